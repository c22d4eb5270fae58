"""Starting streams over landing folders.

No stream here has a watermark, because a row counts however late it lands. Spark replays the last micro-batch after
a stop, and every sink is written so that applying a batch twice gives the same table as applying it once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchmill.sources.formats import READ_OPTIONS
from matchmill.sources.schemas import TABLE_SCHEMAS
from matchmill.sources.warehouse import REPLACEABLE_MARKER, Warehouse, open_input


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files arriving in ``<data_dir>/<name>.<format>``, using the table's declared schema."""
    source = open_input(spark, data_dir)
    folder = source.folder
    file_format = source.location(name).rpartition(".")[2]
    landing_path = f"{name}.{file_format}"
    if folder.exists(f"{landing_path}/{REPLACEABLE_MARKER}"):
        raise ValueError(
            f"{name} in {folder.location} was written by a job; a stream can only follow a landing folder"
        )
    # The file source requires a directory or a glob, so pass a single file as a glob that matches it.
    path = folder.child(
        f"{{{landing_path}}}" if folder.is_file(landing_path) else landing_path
    )
    options = READ_OPTIONS[file_format] | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    # By default Spark ignores files more than a week older than the newest one, which could skip backfills.
    return spark.readStream.load(
        path, file_format, TABLE_SCHEMAS[name], maxFileAge="36500d", **options
    )


def start(
    stream_df: DataFrame,
    output: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with the trigger interval ``every`` (e.g. '1 minute'), or else ``availableNow``.

    The checkpoint is stored under ``name`` in the output warehouse, so restarting with the same output resumes.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", output.folder.child(f"_streams/{name}"))
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .start()
    )


def start_summary_sink(
    summary_df: DataFrame, output: Warehouse, name: str, every: str | None = None
) -> StreamingQuery:
    """Write a small streaming aggregate in complete mode, overwriting the table ``name`` on each micro-batch."""
    return start(
        summary_df,
        output,
        name,
        lambda batch_df: output.replace({name: batch_df}),
        "complete",
        every,
    )
