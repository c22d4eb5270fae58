"""Export tables in formats for downstream tools. A rerun overwrites any export at the same path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmill.facts import get_match_start_times
from matchmill.functions.canonical_json import canonical_json
from matchmill.functions.regions import region_of
from matchmill.functions.times import utc_day
from matchmill.operators.joins import SALT, salted_join
from matchmill.sources.formats import READ_OPTIONS
from matchmill.sources.schemas import PARTICIPANTS
from matchmill.sources.tables import read_tables
from matchmill.sources.warehouse import Warehouse, open_input, open_output

PARTITIONED_TABLE = "participants_by_region_day"
PARTITION_COLUMNS = ("region", "game_date")
PARTITIONED_SCHEMA = (
    StructType([*PARTICIPANTS]).add("region", "string").add("game_date", "date")
)


def export_csv(tables: dict[str, DataFrame], output: Warehouse) -> None:
    """Write each table to the directory ``<name>.csv`` as UTF-8, with a header per file and nested values as JSON.

    CSV cannot distinguish nulls from empty strings, so both read back as null. All other values round-trip unchanged.
    """
    output.replace(
        {name: canonical_json(df) for name, df in tables.items()}, file_format="csv"
    )


def export_partitioned(
    participants: DataFrame, match_headers: DataFrame, output: Warehouse
) -> None:
    """Write the participants as Parquet, partitioned by region and date. Rows with a null date are kept."""
    match_dates = get_match_start_times(match_headers).select(
        "match_id", utc_day("start_time").alias("game_date")
    )
    enriched = salted_join(
        participants.withColumn("region", region_of()),
        match_dates,
        "match_id",
        "left",
        keep_salt=True,
    )
    # Rebalance so small partitions get one file and large ones are split across tasks. The salt splits hot matches.
    rebalanced = enriched.hint("rebalance", *PARTITION_COLUMNS, SALT).drop(SALT)
    output.replace({PARTITIONED_TABLE: rebalanced}, partition_by=PARTITION_COLUMNS)


def run_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export match headers and participants as CSV. Returns the participants read back from the export."""
    tables = open_input(spark, data_dir).read_all(["match_headers", "participants"])
    output = open_output(spark, out_dir)
    export_csv(tables, output)
    schema = canonical_json(tables["participants"]).schema
    return spark.read.load(
        output.folder.child("participants.csv"), "csv", schema, **READ_OPTIONS["csv"]
    )


def run_partitioned_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export participants partitioned by region and date. Returns summary statistics for each partition."""
    output = open_output(spark, out_dir)
    export_partitioned(
        *read_tables(spark, data_dir, "participants", "match_headers"), output
    )
    return (
        output.read(PARTITIONED_TABLE, schema=PARTITIONED_SCHEMA)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("participant_rows"),
            F.count_distinct("match_id").alias("matches_count"),
            F.sum("kills").alias("kills"),
        )
    )


def run_canonical_json(
    spark: SparkSession, data_dir: str, table: str = "match_headers_extract"
) -> DataFrame:
    """Return a table with its nested values serialized as canonical JSON strings."""
    return canonical_json(open_input(spark, data_dir).read(table))
