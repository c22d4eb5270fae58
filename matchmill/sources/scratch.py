"""Storage for intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchmill.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet writers and readers buffer a whole row group, and by default its size is first checked after 100 rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="matchmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, *partition_by: str, large_rows: bool = False) -> DataFrame:
    """Like `checkpoint_dataframe`, but use Parquet for column and partition pruning and accurate size statistics.

    Set ``large_rows`` to write and read megabyte-sized rows in small row groups.
    """
    location = _write_to_scratch(
        rows, *partition_by, **(_LARGE_ROW_WRITE_OPTIONS if large_rows else {})
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


class AppendOnlyStagingTable:
    """A staging table that an iterative job appends to at each step and reads back in a single scan."""

    def __init__(self, spark: SparkSession, schema: str):
        self._spark = spark
        self._schema = schema
        self._locations = []

    def add(self, rows: DataFrame) -> None:
        """Materialize the rows and append them to the table."""
        self._locations.append(_write_to_scratch(rows))

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(*self._locations)


def _write_to_scratch(
    rows: DataFrame, *partition_by: str, **options: int | bool
) -> str:
    scratch = Folder(rows.sparkSession, get_scratch_root(rows.sparkSession))
    name = f"staged-{uuid.uuid4().hex}"
    rows.write.options(**options).partitionBy(*partition_by).parquet(
        scratch.child(name)
    )
    scratch.remove_at_exit(name)
    return scratch.child(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
