"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.functions.columns import get_unique_column_name
from matchmill.llm.arrays import BATCH_BYTES, split_batches_by_size
from matchmill.operators.sieve import split_by_bloom_filter
from matchmill.session import apply_scaling_config
from matchmill.sources.scratch import staged
from matchmill.sources.tables import spread

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_plain_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return apply_scaling_config(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of texts, spread across partitions for map-side processing."""
    return spread(read_plain_table(spark, data_dir, name))


def stage(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Materialize a DataFrame in shared storage and read it back, letting Spark clean up its upstream shuffle files."""
    conf = apply_scaling_config(df.sparkSession).conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return staged(df, large_rows=large_rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage_with_row_ids(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Add a unique ``row`` id and `stage`. The id distinguishes duplicates and, once written, is stable on retries."""
    return stage(df.withColumn("row", F.monotonically_increasing_id()), large_rows)


def select_keyed_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id, text_hash, text`` and any extra columns. Id and hash identify a document even if ids repeat."""
    text = F.col("text").cast("string")
    columns = {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64(text),
        "text": text,
        **extra_columns,
    }
    return docs.select(*[column.alias(name) for name, column in columns.items()])


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], dict],
    schema: str,
    column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace a text column with the columns that ``func`` returns for each size-limited batch, one value per row."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    passthrough_names = [field.name for field in passthrough_fields]

    def map_batches(batches):
        for batch in split_batches_by_size(batches, batch_bytes, column):
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_names},
                    **func(batch[column]),
                }
            )

    return df.mapInArrow(
        map_batches,
        ", ".join(
            [
                *(f"{f.name} {f.dataType.simpleString()}" for f in passthrough_fields),
                schema,
            ]
        ),
    )


def with_row_keys(docs: DataFrame, key: str) -> DataFrame:
    """Add a string column ``key`` that is unique per row and stable across scans.

    The key is derived from ``doc_id`` where that is unique. Only rows whose id may be null or duplicated get a
    surrogate key and are staged.
    """
    keyed = docs.withColumn(key, F.concat(F.lit("id "), F.col("doc_id").cast("string")))
    ambiguous_keys = stage(
        keyed.groupBy(key).count().filter((F.col("count") > 1) | F.isnull(key))
    )
    if ambiguous_keys.isEmpty():
        return keyed
    maybe_ambiguous, unique = split_by_bloom_filter(keyed, ambiguous_keys, [key])
    return unique.unionByName(
        stage(
            maybe_ambiguous.withColumn(
                key, F.monotonically_increasing_id().cast("string")
            )
        )
    )


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to their results on the keys from `select_keyed_texts`. The id comparison is null-safe.

    Results usually cover few documents, so a Bloom filter separates out the rest to avoid shuffling their texts.
    """
    result_id_col = get_unique_column_name(docs, "verdict_id")
    result_hash_col = get_unique_column_name(docs, "verdict_hash")
    doc_id = F.col("doc_id").cast("long")
    join_condition = doc_id.eqNullSafe(F.col(result_id_col)) & (
        F.xxhash64(F.col("text").cast("string")) == F.col(result_hash_col)
    )
    renamed = results.withColumnsRenamed(
        {"doc_id": result_id_col, "text_hash": result_hash_col}
    )
    candidates, unmatched = (
        part.drop(result_id_col)
        for part in split_by_bloom_filter(
            docs.withColumn(result_id_col, doc_id), renamed, [result_id_col]
        )
    )
    joined = candidates.join(renamed, join_condition, how).drop(
        result_id_col, result_hash_col
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def select_kept_documents(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the documents flagged ``kept``, deduplicated by id and text. ``groups`` has one row per input row."""
    counts = groups.groupBy("doc_id", "text_hash", "kept").count()
    dropped_or_duplicated = stage(counts.filter("NOT kept OR count > 1"))
    hash_col = get_unique_column_name(docs, "text_hash")
    unique_docs = join_document_results(docs, dropped_or_duplicated, "left_anti")
    duplicate_keys = dropped_or_duplicated.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = join_document_results(
        docs, duplicate_keys, "left_semi"
    ).withColumn(hash_col, F.xxhash64("text"))
    return unique_docs.union(
        duplicate_docs.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )
