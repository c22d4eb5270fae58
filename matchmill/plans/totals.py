"""Incrementally update champion totals from new extracts and new stored rows, avoiding a full recompute.

The totals aggregate the distinct rows of two normally append-only tables: ``participants`` and the history of all
extracts. Each update records which of their files it has processed and treats all other files as new.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.concurrency import execute_concurrently
from matchmill.functions.measures import total
from matchmill.operators.joins import prefilter_by_keys, unseen_rows
from matchmill.operators.unions import union_by_name
from matchmill.sources.arrivals import FileChangeTracker
from matchmill.sources.compaction import compact_if_needed
from matchmill.sources.layout import cluster_tables
from matchmill.sources.schemas import PARTICIPANTS
from matchmill.sources.tables import conform_to_schema
from matchmill.sources.warehouse import Warehouse, open_input, open_output

TOTALS_TABLE = "champion_totals"
EXTRACTED_TABLE = "champion_totals_extracts"
_COUNTED_MARKER = "counted"


def update_champion_totals(
    source: Warehouse, target: Warehouse, extract: DataFrame
) -> None:
    """Update the target's totals to cover the source's participants and all extracts so far, including ``extract``.

    A full rebuild occurs only on the first run, if a processed file changed or was deleted, or after a partial update.
    """
    compact_if_needed(target, [EXTRACTED_TABLE])
    source_tracker = FileChangeTracker(source, "participants", target, _COUNTED_MARKER)
    new_extract = conform_to_schema(extract, "participants")
    has_extracts = target.has(EXTRACTED_TABLE)
    if has_extracts:
        new_extract = unseen_rows(new_extract, target.read(EXTRACTED_TABLE), "match_id")
    is_current = has_extracts and target.is_marked(TOTALS_TABLE, _COUNTED_MARKER)
    needs_rebuild = (
        not is_current
        or source_tracker.vanished
        or FileChangeTracker(target, EXTRACTED_TABLE, target, _COUNTED_MARKER).vanished
    )

    writes = [partial(target.append, cluster_tables({EXTRACTED_TABLE: new_extract}))]
    if needs_rebuild:
        source_tracker.forget()
        writes.append(
            partial(
                target.replace,
                {
                    TOTALS_TABLE: _compute_deltas(
                        _tag_rows([source_tracker.new_rows()], counted=False)
                    )
                },
            )
        )
    execute_concurrently(target.spark, *writes)
    trackers = source_tracker, FileChangeTracker(
        target, EXTRACTED_TABLE, target, _COUNTED_MARKER
    )
    if needs_rebuild:
        source_tracker.record()
        trackers[1].forget()

    new_rows = _tag_rows([tracker.new_rows() for tracker in trackers], counted=False)
    counted_rows = prefilter_by_keys(
        _tag_rows([tracker.known_rows() for tracker in trackers], counted=True),
        new_rows,
        "match_id",
    )
    partial_totals = target.read(TOTALS_TABLE).unionByName(
        _compute_deltas(new_rows.unionByName(counted_rows))
    )
    target.replace(
        {
            TOTALS_TABLE: partial_totals.groupBy("champion")
            .sum()
            .toDF(*partial_totals.columns)
        }
    )
    for tracker in trackers:
        tracker.record()
    target.mark(TOTALS_TABLE, _COUNTED_MARKER)


def _tag_rows(tables: list[DataFrame], counted: bool) -> DataFrame:
    """Union the tables with ``stored`` and ``counted`` flags. Only the first table's rows are flagged as stored."""
    return union_by_name(
        conform_to_schema(df, "participants").withColumns(
            {"stored": F.lit(index == 0), "counted": F.lit(counted)}
        )
        for index, df in enumerate(tables)
    )


def _compute_deltas(df: DataFrame) -> DataFrame:
    """Compute per-champion deltas from uncounted rows. An extract row leaves ``added_games`` once it is also stored."""
    is_stored = F.col("stored")
    is_counted = F.col("counted")
    deduplicated = df.groupBy(*PARTICIPANTS.names).agg(
        (~F.bool_or(is_counted)).alias("is_new"),
        (~F.bool_or(is_stored)).alias("is_added"),
        (F.bool_or(is_counted) & ~F.bool_or(is_counted & is_stored)).alias("was_added"),
    )
    is_new = F.col("is_new")
    return deduplicated.groupBy("champion").agg(
        F.count_if(is_new).alias("games"),
        F.count_if(is_new & F.col("win")).alias("wins"),
        *[
            total(F.when(is_new, F.col(name))).alias(name)
            for name in ("kills", "deaths", "assists")
        ],
        (F.count_if("is_added") - F.count_if("was_added")).alias("added_games"),
    )


def run_incremental_champion_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bring ``champion_totals`` up to date with ``participants_extract``, building it first if need be."""
    source = open_input(spark, data_dir)
    target = open_output(spark, out_dir)
    source.require("participants", "participants_extract")
    update_champion_totals(source, target, source.read("participants_extract"))
    return target.read(TOTALS_TABLE)
