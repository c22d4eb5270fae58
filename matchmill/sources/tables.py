"""Readers that conform the input tables of reports and models to their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmill.sources.schemas import TABLE_SCHEMAS, LONG, STORED_NAME_BY_ALIAS
from matchmill.sources.warehouse import open_input


def normalize_metric_names(df: DataFrame) -> DataFrame:
    """Rename an extract's metric aliases to their stored names, coalescing the columns if both are present."""
    for alias, stored_name in STORED_NAME_BY_ALIAS.items():
        if alias in df.columns and stored_name in df.columns:
            df = df.withColumn(stored_name, F.coalesce(stored_name, alias)).drop(alias)
        elif alias in df.columns:
            df = df.withColumnRenamed(alias, stored_name)
    return df


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of the named table, in schema order.

    Counts stored as another numeric type, as pandas does when a value is missing, are cast back to long.
    """
    df, declared_schema = normalize_metric_names(df), TABLE_SCHEMAS[name]
    if df.schema == declared_schema:
        return df
    missing = [column for column in declared_schema.names if column not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return df.select(
        *[
            F.col(f.name).try_cast(LONG).alias(f.name) if f.dataType == LONG else f.name
            for f in declared_schema
        ]
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that would otherwise leave cores idle. Use before expensive per-row work.

    Spark divides a small file into one split per core, but only one split gets the file's single row group.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return (
        df.repartition(cores)
        if splits < cores or (splits == cores and len(df.inputFiles()) < cores)
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, or raise an error listing all missing tables."""
    tables = {
        name: conform_to_schema(df, name)
        for name, df in open_input(spark, data_dir).read_all(names).items()
    }
    # Documents compress tenfold and are slow to parse, so file size underestimates the processing cost.
    return [
        spread(df) if name == "match_documents" else df for name, df in tables.items()
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table from ``data_dir``."""
    return read_tables(spark, data_dir, name)[0]
