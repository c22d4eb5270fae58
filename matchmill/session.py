"""SparkSession creation and default configuration.

Jobs also work with externally created sessions: whenever a job opens a directory, `apply_scaling_config` fills in the
settings needed for large or messy data.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs generate more classes per iteration than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column takes longer than building the Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SCALING_CONFIG = {
    # Without this, AQE leaves a skewed join key in one task whenever splitting it would add a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches by champion or day have a few hundred groups; past the default of 128, aggregation falls back to sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The JVM and Python both hold several off-heap copies of an Arrow batch; the default is eight times this size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streams accept arbitrarily late data, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, an all-null column written by pandas is inferred as integer and conflicts with string columns.
    "spark.sql.parquet.reader.respectUnknownTypeAnnotation.enabled": "true",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    config = {**STARTUP_CONFIG, **(config or {})}
    builder = SparkSession.builder.appName("matchmill").config(map=config)
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_unless_configured(spark, {"spark.sql.session.timeZone": "UTC"})
    return apply_scaling_config(spark)


def apply_scaling_config(spark: SparkSession) -> SparkSession:
    """Apply `SCALING_CONFIG` (skew joins, on-disk streaming state, etc.) without overriding the caller's settings."""
    _set_unless_configured(spark, SCALING_CONFIG)
    return spark


def _set_unless_configured(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
