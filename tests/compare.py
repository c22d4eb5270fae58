"""Helpers for comparing job results with each job's DuckDB reference SQL."""

import importlib
import importlib.util
import math
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa

from matchmill.jobs import discover_jobs

JOBS = discover_jobs()


def _find_reference_sql(name):
    module = JOBS[name].__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


REFERENCE_SQL = {name: query for name in JOBS if (query := _find_reference_sql(name))}


def answer(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def to_tuples(table):
    """Convert an Arrow table or DataFrame to tuples, with timestamps as naive UTC."""
    return list(
        zip(*[column.to_pylist() for column in _normalize_types(table).columns])
    )


def assert_tables_equal(actual, expected, ordered=False):
    """Assert that schemas and rows match. Doubles use a tolerance because summation order can differ."""
    actual, expected = _normalize_types(actual), _normalize_types(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, to_tuples(expected), ordered)


def assert_rows(actual, expected, ordered=False):
    """Assert that a table contains exactly the expected tuples."""
    actual = to_tuples(actual)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def simulate_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


@contextmanager
def work_done(spark):
    """Collect Spark metrics for the enclosed block: ``jobs``, ``rows_read`` from files and ``bytes_shuffled``."""
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = range(first_job_id, context.dagScheduler().numTotalJobs())
    stages = {
        stage
        for job in jobs
        for stage in spark.sparkContext.statusTracker().getJobInfo(job).stageIds
    }
    metrics.jobs = len(jobs)
    tracked_stages = filter(spark.sparkContext.statusTracker().getStageInfo, stages)
    attempts = [
        context.statusStore().lastStageAttempt(stage) for stage in tracked_stages
    ]
    metrics.rows_read = sum(attempt.inputRecords() for attempt in attempts)
    metrics.bytes_shuffled = sum(attempt.shuffleWriteBytes() for attempt in attempts)


def lose_one_map_output(context, shuffles):
    """Unregister the first map output of each shuffle and return a function that counts the recovered shuffles."""
    tracker = context.env().mapOutputTracker()
    executor = context.env().blockManager().blockManagerId()
    output_counts = {
        shuffle: count
        for shuffle in shuffles
        if (count := tracker.getNumAvailableOutputs(shuffle))
    }
    for shuffle in output_counts:
        tracker.unregisterMapOutput(shuffle, 0, executor)
    return lambda: sum(
        tracker.getNumAvailableOutputs(shuffle) == count
        for shuffle, count in output_counts.items()
    )


def capture_query_plans(spark, job):
    """Return the physical plans of a job's result and of every query it runs eagerly, including checkpoints."""
    bus = spark.sparkContext._jsc.sc().listenerBus()
    store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query():
        spark.sql("SELECT 1").collect()
        bus.waitUntilEmpty()
        return store.executionsList().last().executionId()

    start_id = run_marker_query()
    result_plan = job()._jdf.queryExecution().executedPlan().toString()
    return result_plan + "".join(
        store.execution(n).get().physicalPlanDescription()
        for n in range(start_id, run_marker_query())
    )


def _normalize_types(table):
    table = table if isinstance(table, pa.Table) else table.toArrow()
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
