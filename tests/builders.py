"""Builders for small test tables. All players, matches and documents in the tests are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchmill.sources.schemas import TABLE_SCHEMAS, SOLO_QUEUE, STORED_NAME_BY_ALIAS

BASE_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)
_ALIAS_BY_STORED_NAME = {
    stored_name: alias for alias, stored_name in STORED_NAME_BY_ALIAS.items()
}

ARROW_SCHEMAS = {
    name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()
}
ARROW_SCHEMAS["players_extract"] = ARROW_SCHEMAS["players"].append(
    pa.field("summoner_name", pa.string())
)
ARROW_SCHEMAS["participants_extract"] = pa.schema(
    [
        *[
            field.with_name(_ALIAS_BY_STORED_NAME.get(field.name, field.name))
            for field in ARROW_SCHEMAS["participants"]
        ],
        ("team_id", pa.int64()),
        ("item_ids", pa.list_(pa.int64())),
    ]
)


def arrow(name, rows):
    """Build an Arrow table with the named schema from tuples or dicts. Missing columns are null."""
    schema = ARROW_SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(arrow(name, rows))


def write_tables(data_dir, **tables):
    """Write each table as a single Parquet file and return the directory path."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow(name, rows), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def write_landing_file(data_dir, name, rows):
    """Add one more file to a table's landing folder. It appears whole, since a stream may be watching."""
    landing_dir = Path(data_dir) / f"{name}.parquet"
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(name, rows), landing_dir / "_incoming")
    (landing_dir / "_incoming").rename(
        landing_dir / f"part-{len(list(landing_dir.iterdir())):03d}.parquet"
    )


def at(**offset):
    return BASE_TIME + timedelta(**offset)


def naive_timestamp(**offset):
    """Return ``at(**offset)`` as a naive UTC datetime, for comparison with query results."""
    return at(**offset).replace(tzinfo=None)


def header(match_id, **offset):
    return (match_id, "CLASSIC", "31.1", 1800, int(at(**offset).timestamp() * 1000))


def seat(match_id, puuid, champion="Ana", win=True, **metrics):
    return {
        "match_id": match_id,
        "puuid": puuid,
        "champion": champion,
        "win": win,
        **metrics,
    }


def entry(puuid, without=None, **overrides):
    """Build an element of ``info.participants``."""
    fields = {
        "puuid": puuid,
        "championName": "Ana",
        "kills": 1,
        "deaths": 2,
        "assists": 3,
        "goldEarned": 4,
        "totalDamageDealtToChampions": 5,
        "visionScore": 6,
        "win": True,
        **overrides,
    }
    return {key: value for key, value in fields.items() if key != without}


def body(match_id, participants, **info):
    return json.dumps(
        {
            "metadata": {"matchId": match_id},
            "info": {"participants": participants, **info},
        }
    )


def fetch(fetch_id, match_id, response_body, status=200, **offset):
    return (fetch_id, match_id, at(**offset), status, response_body)


def ladder(ladder_id, points_by_player, queue=SOLO_QUEUE, region="euw1", **offset):
    entries = [
        {"puuid": puuid, "leaguePoints": points} for puuid, points in points_by_player
    ]
    return (ladder_id, region, queue, at(**offset), entries)
