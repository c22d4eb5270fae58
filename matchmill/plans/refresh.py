"""End-to-end pipeline from landed documents to the regional report: extract, merge, load, report.

Every step is idempotent. The extract and merge steps also track which files they have processed, so a later run
parses only newly landed documents and appends their rows without rewriting any existing file.
"""

from pyspark.sql import DataFrame, SparkSession

from matchmill.concurrency import map_concurrently
from matchmill.plans.extract import append_to_extract
from matchmill.plans.load import generate_temp_database_name
from matchmill.plans.merge import is_merged, merge_into
from matchmill.reports.overview import region_activity
from matchmill.sources.arrivals import FileChangeTracker
from matchmill.sources.catalog import read_catalog_tables, register_tables
from matchmill.sources.schemas import STORED_TABLES
from matchmill.sources.warehouse import Warehouse, open_input, open_working_copy

REPORT_TABLE = "region_report"
LANDED_SUFFIX = "_landed"


def refresh_warehouse(source: Warehouse, target: Warehouse, database: str) -> None:
    """Refresh the target's three tables, their catalog entries and the regional report from the source documents."""
    document_tracker = FileChangeTracker(source, "match_documents", target, "extracted")
    if document_tracker.arrived or not target.has("participants" + LANDED_SUFFIX):
        append_to_extract(document_tracker.new_rows(), target, LANDED_SUFFIX)
        document_tracker.record()

    def create_tracker(name: str) -> FileChangeTracker:
        return FileChangeTracker(target, name + LANDED_SUFFIX, target, "taken")

    trackers = zip(
        STORED_TABLES, map_concurrently(target.spark, create_tracker, STORED_TABLES)
    )
    pending = {
        name: tracker
        for name, tracker in trackers
        if tracker.arrived or not is_merged(target, name)
    }
    merge_into(target, {name: tracker.new_rows() for name, tracker in pending.items()})
    for tracker in pending.values():
        tracker.record()

    register_tables(target, database, STORED_TABLES)
    participants = read_catalog_tables(target.spark, database, STORED_TABLES)[
        "participants"
    ]
    target.replace({REPORT_TABLE: region_activity(participants)})


def run_end_to_end_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Extract the landed documents, merge and load them, and return the regional report. Rerun to resume."""
    source = open_input(spark, data_dir)
    target = open_working_copy(source, out_dir, STORED_TABLES)
    refresh_warehouse(source, target, database or generate_temp_database_name())
    return target.read(REPORT_TABLE)
