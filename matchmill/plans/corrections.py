"""Upsert corrections into the stored tables and preview the changes an extract would make.

As with merges, tables are updated in ``out_dir``, a failed load leaves them intact, and loads are idempotent.
Once a table is an unpartitioned directory there, a load rewrites only the files that contain a changed match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.functions.canonical_json import canonical_json
from matchmill.functions.columns import quoted, get_unique_column_name
from matchmill.ingest.documents import parse_headers
from matchmill.operators.joins import (
    broadcast_or_salted_join,
    prefilter_by_keys,
    salted_join,
    skew_join,
)
from matchmill.operators.ranking import last_per_key
from matchmill.operators.unions import comparable, union_by_name
from matchmill.plans.merge import MERGED
from matchmill.plans.patching import is_patchable, patch_table
from matchmill.sources.schemas import MATCH_HEADERS
from matchmill.sources.scratch import checkpoint_dataframe
from matchmill.sources.tables import (
    conform_to_schema,
    read_table,
    normalize_metric_names,
)
from matchmill.sources.warehouse import Warehouse, open_input, open_working_copy

UNKEYED_TABLE = "participants_without_match_id"


def latest_headers(match_documents: DataFrame) -> DataFrame:
    """Return one header per match, from its most recently fetched usable document."""
    headers = (
        parse_headers(match_documents)
        .filter("usable")
        .select(*MATCH_HEADERS.names, "fetched_at", "fetch_id")
    )
    return last_per_key(headers, ["match_id"], ["fetched_at", "fetch_id"]).select(
        *MATCH_HEADERS.names
    )


def with_matches_replaced(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union ``incoming`` with the stored rows of all other matches. Stored rows with a null match ID are kept."""
    retained = broadcast_or_salted_join(
        stored, incoming.select("match_id").distinct(), "match_id", "left_anti"
    )
    return retained.unionByName(incoming, allowMissingColumns=True)


def find_changed_matches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the IDs of new or changed matches in ``incoming``. The comparison is null-safe and counts duplicates."""
    sign_col = get_unique_column_name(union_by_name([stored, incoming]), "sign")
    candidates = prefilter_by_keys(stored, incoming, "match_id")
    combined = union_by_name(
        [
            candidates.withColumn(sign_col, F.lit(-1)),
            incoming.withColumn(sign_col, F.lit(1)),
        ]
    )
    row_struct = F.struct(
        *[quoted(name) for name in combined.columns if name != sign_col]
    )
    return (
        combined.groupBy("match_id", row_struct.alias("row"))
        .agg(F.sum(sign_col).alias("balance"), F.max(sign_col).alias("newest"))
        .groupBy("match_id")
        .agg(F.expr("bool_or(balance != 0) AND max(newest) = 1").alias("differs"))
        .filter("differs")
        .drop("differs")
    )


def replace_matches(
    target: Warehouse, table_name: str, stored: DataFrame, incoming: DataFrame
) -> None:
    """Update a table to the result of `with_matches_replaced`, given its current contents in ``stored``.

    ``incoming`` must have distinct rows and non-null match IDs, so a table deduplicated by a merge stays deduplicated.
    """
    schema = union_by_name([stored, incoming]).schema
    if not is_patchable(target, table_name, schema):
        target.replace({table_name: with_matches_replaced(stored, incoming)})
        return
    changed_ids = checkpoint_dataframe(find_changed_matches(stored, incoming))
    updates = skew_join(incoming, changed_ids, "match_id")
    patch_table(
        target,
        table_name,
        schema,
        changed_ids,
        lambda df: with_matches_replaced(df, updates),
        lasting=[MERGED],
    )


def upsert_match_headers(target: Warehouse, headers: DataFrame) -> DataFrame:
    """Upsert ``headers`` (one row per match), replacing all stored rows with the same match ID.

    Returns the written table with each row's ``action``: 'updated', 'inserted' or 'kept'.
    """
    stored = target.read("match_headers")
    headers = checkpoint_dataframe(headers)
    existing = (
        prefilter_by_keys(stored, headers, "match_id")
        .select("match_id", F.lit("updated").alias("action"))
        .distinct()
    )
    actions = checkpoint_dataframe(
        headers.select("match_id")
        .join(existing, "match_id", "left")
        .fillna({"action": "inserted"})
    )
    replace_matches(target, "match_headers", stored, headers)
    return salted_join(
        target.read("match_headers"), actions, "match_id", "left"
    ).fillna({"action": "kept"})


def replace_reloaded_matches(target: Warehouse, extract: DataFrame) -> None:
    """Overwrite each extracted match's participants with the extract's distinct rows, never mixing old and new rows.

    Columns missing from the stored table are dropped. Rows with a null match ID are written to a separate table.
    Nested values are serialized to JSON strings if the stored table uses that format, as it does after a merge.
    """
    stored, extract = normalize_metric_names(
        target.read("participants")
    ), normalize_metric_names(extract)
    extra_columns = [name for name in extract.columns if name not in stored.columns]
    incoming = extract.filter(F.isnotnull("match_id")).drop(*extra_columns)
    if canonical_json(stored).dtypes == stored.dtypes:
        incoming = comparable(incoming)
    target.replace({UNKEYED_TABLE: extract.filter(F.isnull("match_id"))})
    replace_matches(target, "participants", stored, incoming.distinct())


def extract_change_report(participants: DataFrame, extract: DataFrame) -> DataFrame:
    """Compare each match in an extract with the stored table, counting the distinct rows that are shared or differ.

    ``status`` is 'new' (no stored rows), 'known' (no added rows), 'extended' (only adds rows) or 'conflict'.
    """
    incoming = conform_to_schema(extract, "participants").filter(
        F.isnotnull("match_id")
    )
    stored = prefilter_by_keys(
        conform_to_schema(participants, "participants"), incoming, "match_id"
    )
    in_store = F.col("in_store")
    in_extract = F.col("in_extract")
    match_diffs = (
        stored.withColumn("stored", F.lit(True))
        .unionByName(incoming.withColumn("stored", F.lit(False)))
        .groupBy(*incoming.columns)
        .agg(
            F.bool_or("stored").alias("in_store"),
            F.bool_or(~F.col("stored")).alias("in_extract"),
        )
        .groupBy("match_id")
        .agg(
            F.count_if(in_store & in_extract).alias("shared_rows"),
            F.count_if(~in_store).alias("extract_only_rows"),
            F.count_if(~in_extract).alias("stored_only_rows"),
        )
    )
    shared = F.col("shared_rows")
    extract_only = F.col("extract_only_rows")
    stored_only = F.col("stored_only_rows")
    status = (
        F.when(shared + stored_only == 0, "new")
        .when(extract_only == 0, "known")
        .when(stored_only == 0, "extended")
        .otherwise("conflict")
    )
    return match_diffs.filter(shared + extract_only > 0).withColumn("status", status)


def run_upsert_match_headers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert match headers from the latest fetched documents."""
    headers = latest_headers(read_table(spark, data_dir, "match_documents"))
    return upsert_match_headers(
        open_working_copy(open_input(spark, data_dir), out_dir, ["match_headers"]),
        headers,
    )


def run_replace_reloaded_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load ``participants_extract`` in place of the stored rows of its matches, and return the table."""
    source = open_input(spark, data_dir)
    extract = source.read("participants_extract")
    target = open_working_copy(source, out_dir, ["participants"])
    replace_reloaded_matches(target, extract)
    return target.read("participants")


def run_extract_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ``participants_extract`` would change, match by match. Writes nothing."""
    tables = open_input(spark, data_dir).read_all(
        ["participants", "participants_extract"]
    )
    return extract_change_report(*tables.values())
