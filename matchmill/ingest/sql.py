"""What the ingest jobs return with their default arguments, in DuckDB SQL. The tests compare the two."""

from matchmill.facts_sql import LADDER_ELEMENTS
from matchmill.ingest.documents import HEADER_KEYS, PARTICIPANT_KEYS
from matchmill.sources.schemas import BOOLEAN, LONG, MATCH_HEADERS, PARTICIPANTS, STRING

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "BOOLEAN": "'BOOLEAN'",
}
_SQL_TYPES = {STRING: "VARCHAR", LONG: "BIGINT", BOOLEAN: "BOOLEAN"}


def json_value(source: str, path: str, sql_type: str) -> str:
    """The value at a path if it has the JSON type that fits ``sql_type``, else null."""
    found = f"TRY_CAST(json_extract_string({source}, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type({source}, '$.{path}') IN ({_JSON_TYPES[sql_type]}) THEN {found} END"


def json_list(source: str, path: str) -> str:
    """The elements of the list at a path, or null if there is no list."""
    return f"CASE WHEN json_type({source}, '$.{path}') = 'ARRAY' THEN json_extract({source}, '$.{path}[*]') END"


def _json_field_error_sql(field: str, source: str, path: str, typed: str) -> str:
    kind = f"json_type({source}, '$.{path}')"
    return f"""{{field: '{field}', fault: CASE WHEN {kind} IS NULL THEN 'absent' WHEN {kind} = 'NULL' THEN 'null'
                                               WHEN {typed} IS NULL THEN 'mistyped' END}}"""


def _json_field_errors_sql(
    prefix: str, source: str, keys: dict[str, str], table
) -> str:
    types = {key: _SQL_TYPES[table[name].dataType] for name, key in keys.items()}
    return ", ".join(
        _json_field_error_sql(
            prefix + key, source, key, json_value(source, key, types[key])
        )
        for key in types
    )


_REQUIRED_KEYS = """['puuid', 'championName', 'kills', 'deaths', 'assists', 'goldEarned',
    'totalDamageDealtToChampions', 'visionScore', 'win']"""

DOCUMENTS = f"""(
    SELECT *, coalesce(first_broken - 1, len(elements), 0)::INT AS kept,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'failed_request'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN match_id IS NULL THEN 'no_match_id'
                WHEN json_type(doc, '$.info') IS DISTINCT FROM 'OBJECT' THEN 'no_info' END AS unusable
    FROM (SELECT *, list_position([list_has_all(json_keys(e), {_REQUIRED_KEYS}) IS TRUE FOR e IN elements], false)
                 AS first_broken
          FROM (SELECT *, {json_value("doc", "metadata.matchId", "VARCHAR")} AS match_id,
                       {json_value("doc", "info.gameMode", "VARCHAR")} AS game_mode,
                       {json_value("doc", "info.gameVersion", "VARCHAR")} AS game_version,
                       {json_value("doc", "info.gameDuration", "BIGINT")} AS game_duration,
                       {json_value("doc", "info.gameStartTimestamp", "BIGINT")} AS game_start_ts,
                       {json_list("doc", "info.participants")} AS elements
                FROM (SELECT fetch_id, match_id AS requested_id, fetched_at, status,
                             CASE WHEN json_valid(body) THEN body END AS doc
                      FROM match_documents))))"""

VALID_DOCUMENTS = f"(SELECT * FROM {DOCUMENTS} WHERE unusable IS NULL)"

DEDUPLICATED_DOCUMENTS = f"(SELECT * FROM {VALID_DOCUMENTS} QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY match_id))"

FIRST_VALID_RESPONSES = f"(SELECT * FROM {VALID_DOCUMENTS} QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY requested_id))"

FLATTEN_PARTICIPANTS = f"""
SELECT fetch_id, participant_pos, match_id,
       {json_value("e", "puuid", "VARCHAR")} AS puuid,
       {json_value("e", "championName", "VARCHAR")} AS champion,
       {json_value("e", "kills", "BIGINT")} AS kills,
       {json_value("e", "deaths", "BIGINT")} AS deaths,
       {json_value("e", "assists", "BIGINT")} AS assists,
       {json_value("e", "goldEarned", "BIGINT")} AS gold_earned,
       {json_value("e", "totalDamageDealtToChampions", "BIGINT")} AS total_damage_to_champions,
       {json_value("e", "visionScore", "BIGINT")} AS vision_score,
       {json_value("e", "win", "BOOLEAN")} AS win
FROM (SELECT fetch_id, match_id, kept, unnest(elements) AS e, generate_subscripts(elements, 1)::INT AS participant_pos
      FROM {VALID_DOCUMENTS})
WHERE participant_pos <= kept"""

MATCH_DIMENSION = f"SELECT match_id, game_mode, game_version, game_duration, game_start_ts FROM {DEDUPLICATED_DOCUMENTS}"

PLAYER_DIMENSION = f"SELECT DISTINCT puuid FROM ({FLATTEN_PARTICIPANTS})"

INGEST_REJECTS = f"""
SELECT 'ladder' AS stage, ladder_id AS source_id, region AS request_key, 'failed_request' AS reason, 0 AS rows_kept
FROM ladders WHERE entries IS NULL
UNION ALL
SELECT 'history', history_id, puuid, 'failed_request', 0 FROM histories WHERE match_ids IS NULL
UNION ALL
SELECT 'match', fetch_id, requested_id, coalesce(unusable, if(elements IS NULL, 'no_participants', 'missing_key')),
       if(unusable IS NULL, kept, 0)
FROM {DOCUMENTS} WHERE unusable IS NOT NULL OR elements IS NULL OR first_broken IS NOT NULL"""

DOCUMENT_FIELD_FAULTS = f"""
WITH documents AS (SELECT *, json_extract(doc, '$.info') AS info FROM {VALID_DOCUMENTS}),
     entries AS (
         SELECT fetch_id, if(place = first_broken, len(elements) - kept, 0) AS skipped, e
         FROM (SELECT *, unnest(elements) AS e, generate_subscripts(elements, 1) AS place FROM documents)),
     faults AS (
         SELECT fetch_id, 0 AS skipped,
                unnest([{_json_field_errors_sql("", "info", HEADER_KEYS, MATCH_HEADERS)},
                        {_json_field_error_sql("participants", "info", "participants", "elements")}], recursive := true)
         FROM documents
         UNION ALL
         SELECT fetch_id, skipped,
                unnest([{_json_field_errors_sql("participants[].", "e", PARTICIPANT_KEYS, PARTICIPANTS)}], recursive := true)
         FROM entries WHERE json_type(e) = 'OBJECT'
         UNION ALL
         SELECT fetch_id, skipped, 'participants[]', 'mistyped'
         FROM entries WHERE json_type(e) IS DISTINCT FROM 'OBJECT')
SELECT field, fault, count(DISTINCT fetch_id) AS documents, count(*) AS occurrences,
       sum(if(fault = 'absent' OR field = 'participants[]', skipped, 0))::BIGINT AS rows_lost,
       min(fetch_id) AS first_fetch_id, max(fetch_id) AS last_fetch_id
FROM faults WHERE fault IS NOT NULL GROUP BY 1, 2"""

LADDER_ENTRIES = f"""
SELECT ladder_id, entry_pos, region, queue, fetched_at, entry.puuid AS puuid, entry.summonerName AS summoner_name,
       entry.leaguePoints AS league_points, entry.wins AS wins, entry.losses AS losses
FROM {LADDER_ELEMENTS}"""

RANKED_PLAYERS = f"""(
    SELECT ladder_id,
           row_number() OVER (PARTITION BY ladder_id ORDER BY league_points DESC NULLS LAST, entry_pos)::INT
               AS player_rank,
           region, puuid, summoner_name, league_points
    FROM ({LADDER_ENTRIES}) WHERE queue = 'RANKED_SOLO_5x5')"""

TOP_LADDER_PLAYERS = f"SELECT * FROM {RANKED_PLAYERS} WHERE player_rank <= 20"

RESOLVE_PUUID = f"""
SELECT region, summoner_id, puuid, count(*) AS entries_count
FROM (SELECT region, entry.summonerId AS summoner_id FROM {LADDER_ELEMENTS})
LEFT JOIN (SELECT DISTINCT * FROM summoners) USING (region, summoner_id)
WHERE summoner_id IS NOT NULL GROUP BY ALL"""

LISTED_MATCHES = """(
    SELECT puuid, generate_subscripts(match_ids, 1)::INT AS match_pos, unnest(match_ids) AS match_id
    FROM (SELECT * FROM histories WHERE match_ids IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, history_id DESC) = 1))"""

RECENT_MATCH_IDS = f"SELECT * FROM {LISTED_MATCHES} WHERE match_pos <= 20"

TOP_PLAYER_MATCH_IDS = f"""
SELECT ladder_id, player_rank, match_pos, puuid, match_id FROM {RANKED_PLAYERS} JOIN {LISTED_MATCHES} USING (puuid)
WHERE player_rank <= 10 AND match_pos <= 5 AND match_id IS NOT NULL"""

TOP_PLAYER_MATCHES = f"""
SELECT ladder_id, player_rank, match_pos, listed.match_id, fetch_id, game_mode, game_duration
FROM ({TOP_PLAYER_MATCH_IDS}) AS listed JOIN {FIRST_VALID_RESPONSES} ON requested_id = listed.match_id"""

CRAWL_FRONTIER = """
WITH listed AS (
         SELECT match_id, count(DISTINCT puuid) AS listed_by,
                make_timestamp(min(epoch_us(fetched_at))) AS first_listed_at
         FROM (SELECT unnest(match_ids) AS match_id, puuid, fetched_at FROM histories)
         WHERE match_id IS NOT NULL GROUP BY 1),
     last_attempts AS (
         SELECT match_id, count(*) OVER (PARTITION BY match_id) AS attempts, status FROM match_documents
         QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT listed.*, coalesce(attempts, 0) AS attempts, status AS last_status
FROM listed ANTI JOIN match_headers USING (match_id)
ANTI JOIN (SELECT match_id FROM match_documents WHERE status = 200) USING (match_id)
LEFT JOIN last_attempts USING (match_id)"""

FETCH_RETRY_OUTCOMES = """
SELECT first_status, count(*) AS matches_count, count(*) FILTER (requests > 1) AS retried, count(wait) AS recovered,
       avg(wait) / 1e6 AS avg_wait_seconds, 100 * recovered / nullif(retried, 0) AS recovery_rate
FROM (SELECT first(status ORDER BY fetched_at, fetch_id) AS first_status, count(*) AS requests,
             min(epoch_us(fetched_at)) FILTER (status = 200) - min(epoch_us(fetched_at)) AS wait
      FROM match_documents GROUP BY match_id)
WHERE first_status IS DISTINCT FROM 200 GROUP BY 1"""

DOCUMENT_CORRECTIONS = f"""
WITH headers AS (
         SELECT fetch_id, match_id, NULL::TEXT AS puuid, NULL::INT AS occurrence, COLUMNS('^game_')::TEXT
         FROM {VALID_DOCUMENTS}),
     seats AS (
         SELECT fetch_id, match_id, puuid,
                row_number() OVER (PARTITION BY fetch_id, puuid ORDER BY participant_pos)::INT AS occurrence,
                COLUMNS(* EXCLUDE (fetch_id, match_id, puuid, participant_pos))::TEXT
         FROM ({FLATTEN_PARTICIPANTS})),
     cells AS (
         SELECT fetch_id, struct_pack(match_id, puuid, occurrence, column_name) AS cell, value
         FROM (FROM headers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^game_')))
               UNION ALL
               FROM seats UNPIVOT INCLUDE NULLS (
                   value FOR column_name IN (COLUMNS(* EXCLUDE (fetch_id, match_id, puuid, occurrence))))))
SELECT cell.match_id, cell.puuid, cell.occurrence, change, cell.column_name, old_value, new_value
FROM (SELECT cell, earlier.value AS old_value, later.value AS new_value,
             CASE WHEN earlier.fetch_id IS NULL THEN 'added' WHEN later.fetch_id IS NULL THEN 'removed'
                  ELSE 'changed' END AS change
      FROM (FROM cells WHERE fetch_id IN (SELECT min(fetch_id) FROM headers GROUP BY match_id)) AS earlier
      FULL JOIN (FROM cells WHERE fetch_id IN (SELECT max(fetch_id) FROM headers GROUP BY match_id)) AS later
      USING (cell))
WHERE change != 'changed' OR old_value IS DISTINCT FROM new_value"""
