"""Register the three tables for SQL queries, either as catalog tables or as temporary views over the files."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.operators.unions import row_counts, union_by_name
from matchmill.reports.inspection import table_shapes
from matchmill.sources.catalog import (
    find_missing_tables,
    read_catalog_tables,
    register_tables,
)
from matchmill.sources.schemas import EXTRACT_SUFFIX, STORED_TABLES
from matchmill.sources.warehouse import Warehouse, open_input, open_output

# Duplicate rows are pre-aggregated before the joins. See `skew_join` for why the join includes `hash(puuid)`.
ACTIVITY_BY_MODE = """
WITH seats AS (
    SELECT match_id, puuid, count(*) AS copies, sum(double(kills)) AS kills, count(kills) AS copies_with_kills
    FROM participants
    GROUP BY match_id, puuid
)
SELECT game_mode,
       sum(copies) AS participant_rows,
       count(DISTINCT match_id) AS matches_count,
       count(DISTINCT puuid) AS players_count,
       try_divide(sum(kills), sum(copies_with_kills)) AS avg_kills
FROM seats
JOIN (SELECT DISTINCT match_id, game_mode FROM match_headers) USING (match_id)
JOIN (SELECT DISTINCT puuid AS known FROM players) ON puuid = known AND hash(puuid) = hash(known)
GROUP BY game_mode
"""


def generate_temp_database_name() -> str:
    """Generate a unique database name so that a run with no database specified cannot modify existing tables."""
    return f"matchmill_{uuid.uuid4().hex[:12]}"


def load_tables(
    tables: Mapping[str, DataFrame], target: Warehouse, database: str
) -> None:
    """Copy tables into ``target`` and register them in ``database``, replacing tables of the same name.

    Registration happens only after all data is written, so a registered table is always complete.
    """
    target.replace(tables)
    register_tables(target, database, tables)


def load_tables_if_absent(
    source: Warehouse, target: Warehouse, database: str, suffix: str = ""
) -> DataFrame:
    """Load any of the three tables missing from the database, each from the source table ``<name><suffix>``.

    Returns each table's ``action`` ('loaded' or 'skipped') and its row count after the load.
    """
    missing_tables = find_missing_tables(source.spark, database, STORED_TABLES)
    if missing_tables:
        inputs = source.read_all([name + suffix for name in missing_tables])
        load_tables(dict(zip(missing_tables, inputs.values())), target, database)
    action = F.when(F.col("table_name").isin(missing_tables), "loaded").otherwise(
        "skipped"
    )
    counts = row_counts(read_catalog_tables(source.spark, database, STORED_TABLES))
    return counts.select("table_name", action.alias("action"), "rows_count")


def create_views(source: Warehouse) -> None:
    """Register the three tables as session-scoped temporary views. No data is copied."""
    for name, df in source.read_all(STORED_TABLES).items():
        df.createOrReplaceTempView(name)


def run_rebuild_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the three catalog tables from files and report their shapes. If an input is missing, none is replaced."""
    database = database or generate_temp_database_name()
    load_tables(
        open_input(spark, data_dir).read_all(STORED_TABLES),
        open_output(spark, out_dir),
        database,
    )
    return table_shapes(read_catalog_tables(spark, database, STORED_TABLES))


def run_load_tables_if_absent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    suffixes: Sequence[str] = ("", EXTRACT_SUFFIX),
) -> DataFrame:
    """Create the catalog tables that do not exist yet.

    Runs the load once per suffix (by default the stored tables, then the extract) and reports the result of each run.
    """
    source, target, database = (
        open_input(spark, data_dir),
        open_output(spark, out_dir),
        database or generate_temp_database_name(),
    )
    return union_by_name(
        load_tables_if_absent(source, target, database, suffix).select(
            F.lit(run_number).alias("run_number"), "*"
        )
        for run_number, suffix in enumerate(suffixes, start=1)
    )


def run_sql_over_views(
    spark: SparkSession,
    data_dir: str,
    question: str = ACTIVITY_BY_MODE,
    parameters: dict | None = None,
) -> DataFrame:
    """Run SQL against the views ``players``, ``match_headers`` and ``participants``, binding ``:name`` parameters."""
    create_views(open_input(spark, data_dir))
    return spark.sql(question, args=parameters)
