"""DuckDB SQL fragments for the shared facts and business rules, used by each package's ``sql`` module.

The SQL favors clarity over scalability. The tests use it as the reference implementation for the Spark jobs.
"""

REGION = """CASE upper(split_part(match_id, '_', 1))
    WHEN 'EUW1' THEN 'Europe' WHEN 'NA1' THEN 'North America' WHEN 'JP1' THEN 'Japan' ELSE 'Other' END"""

START_TIME = """epoch_ms(CASE
    WHEN game_start_ts BETWEEN 1000000000001 AND 253402300799999 THEN game_start_ts
    WHEN game_start_ts BETWEEN -62135596800 AND 253402300799 THEN game_start_ts * 1000 END)"""

WINS = "count(*) FILTER (win)"
WIN_RATE = f"100 * ({WINS} / nullif(count(*), 0))"
KDA = "(sum(kills) + sum(assists)) / nullif(sum(deaths), 0)"

MATCH_STARTS = f"""(
    SELECT match_id, min({START_TIME}) AS start_time FROM match_headers
    WHERE game_start_ts > 0 GROUP BY match_id HAVING start_time IS NOT NULL)"""

GAMES = f"""(
    SELECT puuid, match_id, start_time, {WINS} > 0 AS won
    FROM participants JOIN {MATCH_STARTS} USING (match_id) WHERE puuid IS NOT NULL GROUP BY ALL)"""

PICKS = """(
    SELECT DISTINCT match_id, champion, win FROM participants
    WHERE match_id IS NOT NULL AND champion IS NOT NULL AND win IS NOT NULL)"""

LADDER_ELEMENTS = """(
    SELECT ladder_id, region, queue, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_pos
    FROM ladders)"""

LADDER_OBSERVATIONS = f"""(
    SELECT ladder_id, region, queue, fetched_at, entry.puuid AS puuid, max(entry.leaguePoints) AS league_points
    FROM {LADDER_ELEMENTS} WHERE entry.puuid IS NOT NULL AND entry.leaguePoints IS NOT NULL GROUP BY ALL)"""

DISTINCT_PARTICIPANTS = "(SELECT DISTINCT * FROM participants)"
