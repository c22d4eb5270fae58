"""Ingest an extract from a source that uses different column names."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.functions.columns import quoted
from matchmill.operators.joins import salted_join
from matchmill.sources.schemas import TABLE_SCHEMAS, STORED_NAME_BY_ALIAS, STORED_TABLES
from matchmill.sources.warehouse import Warehouse

# Column names commonly used by other sources, mapped to the stored column names.
COLUMN_ALIASES = {
    "player_id": "puuid",
    "game_id": "match_id",
    "champion_name": "champion",
    **STORED_NAME_BY_ALIAS,
}


def conform_column_names(
    source_tables: Mapping[str, DataFrame],
    extra_aliases: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Rename and reorder the three source tables' columns to match the stored schemas, with extra columns last.

    ``extra_aliases`` maps additional source names to stored names. Raises ValueError listing every stored column
    that is missing or supplied under multiple names.
    """
    aliases = {**COLUMN_ALIASES, **(extra_aliases or {})}
    tables = {}
    errors = []
    for table in STORED_TABLES:
        expected_columns, df = TABLE_SCHEMAS[table].names, source_tables[table]
        names = [
            aliases[name] if aliases.get(name) in expected_columns else name
            for name in df.columns
        ]
        counts = Counter(names)
        invalid_columns = [name for name in expected_columns if counts[name] != 1]
        errors += [
            f"{table}.{name} is {'delivered twice' if counts[name] else 'missing'}"
            for name in invalid_columns
        ]
        if not invalid_columns:
            tables[table] = df.toDF(*names).select(
                *map(quoted, dict.fromkeys([*expected_columns, *names]))
            )
    if errors:
        raise ValueError("; ".join(errors))
    return tables


def conform_delivery(
    source_tables: Mapping[str, DataFrame],
    output: Warehouse,
    extra_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the result of `conform_column_names`. Returns the participants with ``has_match`` and ``has_player``."""
    output.replace(conform_column_names(source_tables, extra_aliases))
    players, match_headers, participants = output.read_all(STORED_TABLES).values()
    for flag, parent_df, key in (
        ("has_match", match_headers, "match_id"),
        ("has_player", players, "puuid"),
    ):
        parent_keys = parent_df.select(key, F.lit(True).alias(flag)).distinct()
        participants = salted_join(participants, parent_keys, key, "left").fillna(
            {flag: False}
        )
    return participants
