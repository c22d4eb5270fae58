"""DuckDB reference queries for the batch jobs with default arguments. Tests compare the job output against these."""

from matchmill.facts_sql import (
    DISTINCT_PARTICIPANTS,
    MATCH_STARTS,
    REGION,
    WIN_RATE,
    WINS,
)
from matchmill.ingest.sql import (
    FIRST_VALID_RESPONSES,
    DEDUPLICATED_DOCUMENTS,
    FLATTEN_PARTICIPANTS,
    LISTED_MATCHES,
    MATCH_DIMENSION,
    RANKED_PLAYERS,
    VALID_DOCUMENTS,
    json_value,
)
from matchmill.reports import sql as reports
from matchmill.sources.schemas import (
    TABLE_SCHEMAS,
    MATCH_HEADERS,
    PARTICIPANTS,
    STORED_TABLES,
)


def _json_list(array_expr: str, loop_var: str, element_expr: str) -> str:
    joined = f"array_to_string([coalesce({element_expr}, 'null') FOR {loop_var} IN {array_expr}], ', ')"
    return f"CASE WHEN {array_expr} IS NOT NULL THEN '[' || coalesce({joined}, '') || ']' END"


def _json_string(value: str) -> str:
    """Build SQL that JSON-encodes a string per character, lowercasing DuckDB's uppercase control-character escapes."""
    escaped = "if(unicode(letter) < 32, lower(to_json(letter)::TEXT), to_json(letter)::TEXT)[2:-2]"
    return f"""'"' || array_to_string([{escaped} FOR letter IN string_split({value}, '')], '') || '"' """


def _json_object(value: str, **members: str) -> str:
    pairs = " || ', ' || ".join(
        f"""'"{key}": ' || coalesce({members[key]}, 'null')"""
        for key in sorted(members)
    )
    return f"CASE WHEN {value} IS NOT NULL THEN '{{' || {pairs} || '}}' END"


_OBJECTIVES = {
    name: f"team.objectives.{name}::TEXT"
    for name in ("tower", "dragon", "inhibitor", "baron")
}
_TEAM = _json_object(
    "team",
    win="team.win::TEXT",
    teamId="team.teamId::TEXT",
    objectives=_json_object("team.objectives", **_OBJECTIVES),
    bans=_json_list("team.bans", "ban", _json_string("ban")),
)
_RENAMED_EXTRACT = """(
    SELECT * RENAME (gold AS gold_earned, damage AS total_damage_to_champions) FROM participants_extract)"""
_NARROW_EXTRACT = (
    f"(SELECT DISTINCT * EXCLUDE (team_id, item_ids) FROM {_RENAMED_EXTRACT})"
)

EXTRACTED_PARTICIPANTS = f"SELECT DISTINCT * EXCLUDE (fetch_id, participant_pos) FROM ({FLATTEN_PARTICIPANTS})"

CRAWL_EXTRACT = f"""{EXTRACTED_PARTICIPANTS}
WHERE fetch_id IN (
    SELECT fetch_id FROM {RANKED_PLAYERS} JOIN {LISTED_MATCHES} AS listed USING (puuid)
    JOIN {FIRST_VALID_RESPONSES} ON requested_id = listed.match_id WHERE player_rank <= 500 AND match_pos <= 10)"""

DOCUMENTS_TO_TABLES = f"SELECT * FROM ({EXTRACTED_PARTICIPANTS}) JOIN ({MATCH_DIMENSION}) USING (match_id)"

CANONICAL_JSON = f"SELECT * REPLACE ({_json_list('teams', 'team', _TEAM)} AS teams) FROM match_headers_extract"

MERGED_PLAYERS = "SELECT * FROM players UNION BY NAME SELECT * FROM players_extract"

MERGED_MATCH_HEADERS = f"SELECT * FROM match_headers UNION BY NAME {CANONICAL_JSON}"

MERGE_SCHEMA_DRIFT = f"""
SELECT * FROM participants
UNION BY NAME SELECT * REPLACE ({_json_list("item_ids", "item", "item::TEXT")} AS item_ids) FROM {_RENAMED_EXTRACT}"""

MERGE_REGIONAL_EXTRACT = " UNION ALL ".join(
    f"""SELECT *, old_rows + new_rows - final_rows AS duplicates_removed FROM (
        SELECT '{table}' AS table_name,
               (SELECT count(*) FROM {table}) AS old_rows,
               (SELECT count(*)::INT FROM (DESCRIBE {table})) AS old_columns,
               (SELECT count(*) FROM {table}_extract) AS new_rows,
               (SELECT count(*)::INT FROM (DESCRIBE {table}_extract)) AS new_columns,
               (SELECT count(*) FROM ({result})) AS final_rows,
               (SELECT count(*)::INT FROM (DESCRIBE {result})) AS final_columns)"""
    for table, result in zip(
        STORED_TABLES, (MERGED_PLAYERS, MERGED_MATCH_HEADERS, MERGE_SCHEMA_DRIFT)
    )
)

DEDUPE_STORED_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(DISTINCT {table}) AS rows_after,
               rows_before - rows_after AS duplicates_removed
        FROM {table}"""
    for table in STORED_TABLES
)

REBUILD_TABLES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_count, {len(TABLE_SCHEMAS[table])} AS columns_count,
               '{",".join(TABLE_SCHEMAS[table].names)}' AS column_names
        FROM {table}"""
    for table in STORED_TABLES
)

LOAD_TABLES_IF_ABSENT = f"""
SELECT unnest([1, 2]) AS run_number, table_name, unnest(['loaded', 'skipped']) AS action, rows_count
FROM ({REBUILD_TABLES})"""

_DASHBOARD = {
    "overview": reports.OVERVIEW,
    "win_distribution": reports.WIN_DISTRIBUTION,
    "match_details": reports.MATCH_DETAILS,
    "game_mode_counts": reports.GAME_MODE_COUNTS,
    "top_game_versions": reports.TOP_GAME_VERSIONS,
    "matches_by_day": reports.MATCHES_BY_DAY,
    "champion_stats": reports.CHAMPION_STATS,
    "player_stats": reports.PLAYER_STATS,
    "combat_stats": reports.COMBAT_STATS,
    "duplicate_keys": reports.DUPLICATE_KEYS,
    "orphan_rows": reports.ORPHAN_ROWS,
    "participants_per_match": reports.PARTICIPANTS_PER_MATCH,
    "region_summary": reports.REGION_SUMMARY,
}

DASHBOARD_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS rows_count FROM ({query})"
    for name, query in _DASHBOARD.items()
)

END_TO_END_REFRESH = f"""
SELECT {REGION} AS region, count(*) AS participant_rows, count(DISTINCT match_id) AS matches_count,
       count(DISTINCT puuid) AS players_count, count(DISTINCT champion) AS champions_count, {WIN_RATE} AS win_rate
FROM (SELECT * FROM participants UNION {EXTRACTED_PARTICIPANTS}) GROUP BY 1"""

CSV_EXPORT = """
SELECT * REPLACE (nullif(match_id, '') AS match_id, nullif(puuid, '') AS puuid, nullif(champion, '') AS champion)
FROM participants"""

PARTITIONED_EXPORT = f"""
SELECT {REGION} AS region, start_time::DATE AS game_date, count(*) AS participant_rows,
       count(DISTINCT match_id) AS matches_count, sum(kills)::BIGINT AS kills
FROM participants LEFT JOIN {MATCH_STARTS} USING (match_id) GROUP BY 1, 2"""

SQL_OVER_VIEWS = """
SELECT game_mode, count(*) AS participant_rows, count(DISTINCT match_id) AS matches_count,
       count(DISTINCT puuid) AS players_count, avg(kills) AS avg_kills
FROM participants SEMI JOIN players USING (puuid)
JOIN (SELECT DISTINCT match_id, game_mode FROM match_headers) USING (match_id) GROUP BY 1"""

UPSERT_MATCH_HEADERS = f"""
WITH latest AS (
    SELECT match_id, game_mode, game_version, game_duration, game_start_ts FROM {VALID_DOCUMENTS}
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT *, 'kept' AS action FROM match_headers ANTI JOIN latest USING (match_id)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN match_headers USING (match_id)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN match_headers USING (match_id)"""

REPLACE_RELOADED_MATCHES = f"""
SELECT * FROM participants ANTI JOIN participants_extract USING (match_id)
UNION ALL SELECT * FROM {_NARROW_EXTRACT} WHERE match_id IS NOT NULL"""

EXTRACT_CHANGE_REPORT = f"""
SELECT match_id, count(*) FILTER (side = 'both') AS shared_rows,
       count(*) FILTER (side = 'extract') AS extract_only_rows,
       count(*) FILTER (side = 'stored') AS stored_only_rows,
       CASE WHEN shared_rows + stored_only_rows = 0 THEN 'new' WHEN extract_only_rows = 0 THEN 'known'
            WHEN stored_only_rows = 0 THEN 'extended' ELSE 'conflict' END AS status
FROM (SELECT match_id, 'both' AS side FROM (FROM participants INTERSECT FROM {_NARROW_EXTRACT})
      UNION ALL SELECT match_id, 'stored' FROM (FROM participants EXCEPT FROM {_NARROW_EXTRACT})
      UNION ALL SELECT match_id, 'extract' FROM (FROM {_NARROW_EXTRACT} EXCEPT FROM participants))
SEMI JOIN participants_extract USING (match_id) GROUP BY match_id"""

INCREMENTAL_CHAMPION_TOTALS = f"""
SELECT champion, count(*) AS games, {WINS} AS wins, coalesce(sum(kills), 0)::BIGINT AS kills,
       coalesce(sum(deaths), 0)::BIGINT AS deaths, coalesce(sum(assists), 0)::BIGINT AS assists,
       count(*) FILTER (added) AS added_games
FROM (SELECT *, false AS added FROM {DISTINCT_PARTICIPANTS}
      UNION ALL SELECT *, true FROM (FROM {_NARROW_EXTRACT} EXCEPT FROM participants))
GROUP BY champion"""

_BEST_HEADER, _BEST_SEAT = (
    " + ".join(f"({name} IS NULL)::INT" for name in table.names)
    + ", "
    + ", ".join(table.names)
    for table in (MATCH_HEADERS, PARTICIPANTS)
)

REPAIR_STORED_TABLES = f"""
FROM (FROM participants WHERE puuid IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY match_id, puuid, if(puuid = 'BOT', champion, NULL), if(puuid = 'BOT', win, NULL)
          ORDER BY {_BEST_SEAT}) = 1)
JOIN (FROM match_headers QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY {_BEST_HEADER}) = 1)
USING (match_id)"""

PLAYER_DIRECTORY = f"""
WITH listed AS (
         SELECT match_id, fetched_at, fetch_id, place, {json_value("e", "puuid", "VARCHAR")} AS puuid,
                {json_value("e", "summonerName", "VARCHAR")} AS summoner_name,
                {json_value("e", "teamPosition", "VARCHAR")} AS main_role
         FROM (SELECT *, unnest(elements) AS e, generate_subscripts(elements, 1) AS place FROM {DEDUPLICATED_DOCUMENTS})),
     known AS (
         SELECT puuid, match_id FROM participants UNION SELECT puuid, match_id FROM listed
         UNION SELECT puuid, NULL FROM players)
SELECT puuid, summoner_name, region, main_role, games
FROM (SELECT puuid, count(match_id) AS games FROM known WHERE puuid IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT puuid, last(summoner_name ORDER BY fetched_at, fetch_id, place) AS summoner_name
           FROM listed WHERE summoner_name != '' GROUP BY 1) USING (puuid)
LEFT JOIN (SELECT puuid, first(region ORDER BY n DESC, region) AS region
           FROM (SELECT puuid, {REGION} AS region, count(*) AS n FROM known WHERE match_id IS NOT NULL GROUP BY 1, 2)
           GROUP BY 1) USING (puuid)
LEFT JOIN (SELECT puuid, first(main_role ORDER BY n DESC, main_role) AS main_role
           FROM (SELECT puuid, main_role, count(*) AS n FROM listed WHERE main_role != '' GROUP BY 1, 2)
           GROUP BY 1) USING (puuid)"""

BACKFILL_PARTICIPANT_DETAILS = f"""
WITH listed AS (
         SELECT match_id, fetch_id AS source_fetch_id, place, {json_value("e", "puuid", "VARCHAR")} AS puuid,
                {json_value("e", "championName", "VARCHAR")} AS champion, {json_value("e", "win", "BOOLEAN")} AS win,
                {json_value("e", "teamId", "BIGINT")} AS team_id,
                {json_value("e", "teamPosition", "VARCHAR")} AS role_name,
                {json_value("e", "totalMinionsKilled", "BIGINT")} AS minions
         FROM (SELECT *, unnest(elements) AS e, generate_subscripts(elements, 1) AS place FROM {DEDUPLICATED_DOCUMENTS}))
SELECT stored.* EXCLUDE (number), team_id, role_name, minions, source_fetch_id
FROM (SELECT *, row_number() OVER () AS number FROM participants) stored
LEFT JOIN listed ON stored.match_id = listed.match_id AND stored.puuid = listed.puuid
                AND (stored.puuid != 'BOT' OR stored.champion = listed.champion AND stored.win = listed.win)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY place) = 1"""
