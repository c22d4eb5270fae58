"""Track each ranked player's current and peak points from ladder snapshots that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchmill.facts import sightings
from matchmill.operators.ranking import last_per_key
from matchmill.sources.scratch import checkpoint_dataframe
from matchmill.sources.warehouse import Warehouse, open_output
from matchmill.streaming.parts import HashPartitionedTable
from matchmill.streaming.runner import read_stream, start

_KEY_COLUMNS = ("region", "queue", "puuid")
_STANDINGS_SCHEMA = """region string, queue string, puuid string,
    league_points long, last_seen_at timestamp, peak_points long, sightings long"""


def ladder_standings(ladders: DataFrame) -> DataFrame:
    """Aggregate standings per region, queue and player. The latest snapshot is chosen by fetch time, not arrival."""
    latest = F.max(F.struct("fetched_at", "ladder_id", "league_points"))
    return (
        sightings(ladders)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            latest["league_points"].alias("league_points"),
            latest["fetched_at"].alias("last_seen_at"),
            F.max("league_points").alias("peak_points"),
            F.count("*").alias("sightings"),
        )
    )


def open_standings_table(output: Warehouse) -> HashPartitionedTable:
    """Open the standings table, which is hash-partitioned by ladder (region and queue)."""
    return HashPartitionedTable(
        output, "ladder_standings", _STANDINGS_SCHEMA, "region", "queue"
    )


def start_standings_upsert(
    ladders: DataFrame, output: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the standings of the players in each micro-batch of snapshots, leaving other ladders unchanged."""
    table = open_standings_table(output)
    table.create_if_absent()

    def upsert(updates_df: DataFrame) -> None:
        updates_df = checkpoint_dataframe(updates_df)
        part_ids = table.parts_of(updates_df)
        table.rewrite(
            last_per_key(
                table.read(part_ids).unionByName(updates_df),
                _KEY_COLUMNS,
                ["sightings"],
            ),
            part_ids,
        )

    return start(
        ladder_standings(ladders), output, "ladder_standings", upsert, "update", every
    )


def run_stream_ladder_standings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each ranked player's current and peak league points as ladder snapshots arrive."""
    output = open_output(spark, out_dir)
    start_standings_upsert(
        read_stream(spark, data_dir, "ladders", files_per_batch), output, every
    ).awaitTermination()
    return open_standings_table(output).read()
