"""What the reports return with their default arguments, in DuckDB SQL. The tests compare the two."""

from matchmill.facts_sql import KDA, REGION, START_TIME, WIN_RATE
from matchmill.sources.schemas import TABLE_SCHEMAS, STORED_TABLES


def _rounded_columns_sql(**expressions: str) -> str:
    return ", ".join(
        f"round(({expression}) * 100) / 100 AS {name}"
        for name, expression in expressions.items()
    )


_COMBAT_AVERAGES = _rounded_columns_sql(
    avg_kills="avg(kills)", avg_deaths="avg(deaths)", avg_assists="avg(assists)"
)
_AVG_GOLD = _rounded_columns_sql(avg_gold="avg(gold_earned)")
_AVG_DAMAGE = _rounded_columns_sql(avg_damage="avg(total_damage_to_champions)")
_AVG_VISION = _rounded_columns_sql(avg_vision="avg(vision_score)")
_AVG_DURATION_MINUTES = _rounded_columns_sql(
    avg_match_duration_min="avg(game_duration) / 60"
)

OVERVIEW = f"""
WITH joined AS (
    SELECT players.puuid AS known_player, match_headers.match_id AS known_match, champion, game_duration, win
    FROM participants LEFT JOIN players USING (puuid) LEFT JOIN match_headers USING (match_id))
SELECT count(DISTINCT known_player) AS players_count, count(DISTINCT known_match) AS matches_count,
       count(*) AS participant_rows, count(DISTINCT champion) AS champions_count,
       {_AVG_DURATION_MINUTES}, {_rounded_columns_sql(avg_win_rate=WIN_RATE)}
FROM joined"""

WIN_DISTRIBUTION = "SELECT win::TEXT AS win, count(*) AS cnt FROM participants GROUP BY 1 ORDER BY 1 DESC NULLS LAST"

REGION_SUMMARY = f"""
WITH recorded AS (SELECT {REGION} AS region, count(DISTINCT match_id) AS ids, {_AVG_DURATION_MINUTES} FROM match_headers GROUP BY 1)
SELECT region, coalesce(ids, count(DISTINCT match_id)) AS matches_count, count(*) AS participant_rows,
       count(DISTINCT puuid) AS players_count, count(DISTINCT champion) AS champions_count,
       {_rounded_columns_sql(win_rate=WIN_RATE)}, avg_match_duration_min
FROM (SELECT *, {REGION} AS region FROM participants) LEFT JOIN recorded USING (region)
GROUP BY region, ids, avg_match_duration_min
ORDER BY list_position(['Europe', 'North America', 'Japan', 'Other'], region)"""

MATCH_DETAILS = f"""
SELECT * EXCLUDE (game_start_ts), {_rounded_columns_sql(duration_min="game_duration / 60")}, {START_TIME} AS game_start_time
FROM match_headers"""

DURATION_HISTOGRAM = """
WITH lengths AS (SELECT round(100 * game_duration::HUGEINT / 60)::HUGEINT AS h FROM match_headers WHERE h IS NOT NULL),
     placed AS (SELECT h, min(h) OVER () AS low, max(h) OVER () - min(h) OVER () AS span FROM lengths),
     binned AS (SELECT least(40 * (h - low) // greatest(span, 1), 39)::INT AS bin, low, span FROM placed)
SELECT bin, (low + bin * span / 40) / 100 AS bin_start, (low + (bin + 1) * span / 40) / 100 AS bin_end,
       count(*) AS matches_count
FROM binned GROUP BY ALL ORDER BY bin"""

GAME_MODE_COUNTS = "SELECT game_mode, count(*) AS cnt FROM match_headers GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST"

REGION_MATCH_COUNTS = f"SELECT {REGION} AS region, count(*) AS cnt FROM match_headers GROUP BY 1 ORDER BY 2 DESC, 1"

TOP_GAME_VERSIONS = """
SELECT game_version, count(*) AS cnt FROM match_headers GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 20"""

MATCHES_BY_DAY = f"""
SELECT {START_TIME}::DATE AS game_date, count(*) AS matches_count FROM match_headers GROUP BY 1 ORDER BY 1 NULLS LAST"""

REGION_MODE_TOTALS = f"""
SELECT ['region_mode', 'region', 'mode', 'all'][grouping(region, game_mode) + 1] AS level, region, game_mode,
       count(DISTINCT match_id) AS matches_count, avg(game_duration) AS avg_duration,
       median(game_duration::DOUBLE) AS median_duration
FROM (SELECT DISTINCT *, {REGION} AS region FROM match_headers WHERE match_id IS NOT NULL)
GROUP BY CUBE (region, game_mode) HAVING count(*) > 0"""

CHAMPION_STATS = f"""
SELECT champion, count(*) AS games, {_rounded_columns_sql(win_rate=WIN_RATE)}, {_COMBAT_AVERAGES}, {_rounded_columns_sql(kda=KDA)},
       {_AVG_GOLD}, {_AVG_DAMAGE}, {_AVG_VISION}
FROM participants GROUP BY 1 HAVING games >= 10 ORDER BY games DESC, champion NULLS LAST LIMIT 30"""

PLAYER_STATS = f"""
SELECT puuid, count(DISTINCT match_id) AS games, {_rounded_columns_sql(win_rate=WIN_RATE)},
       sum(COLUMNS(['kills', 'deaths', 'assists']))::BIGINT, {_rounded_columns_sql(kda=KDA)}, {_AVG_GOLD}, {_AVG_DAMAGE}, {_AVG_VISION},
       left(puuid, 12) || '...' AS puuid_short
FROM participants GROUP BY 1 HAVING games >= 5 ORDER BY games DESC, puuid NULLS LAST LIMIT 30"""

COMBAT_STATS = f"""
SELECT champion, count(*) AS games, {_COMBAT_AVERAGES}, {_AVG_DAMAGE}, {_AVG_GOLD}, {_AVG_VISION}
FROM participants GROUP BY 1 HAVING games >= 10 ORDER BY avg_damage DESC NULLS LAST, champion NULLS LAST LIMIT 30"""

VISION_RANKING = f"""
SELECT *, row_number() OVER (ORDER BY avg_vision DESC NULLS LAST, champion NULLS LAST)::INT AS vision_rank
FROM ({COMBAT_STATS}) ORDER BY vision_rank"""

FILTERED_CHAMPION_STATS = f"""
SELECT champion, count(*) AS games, count(DISTINCT puuid) AS players_count, {WIN_RATE} AS win_rate, {KDA} AS kda,
       avg(total_damage_to_champions) AS avg_damage
FROM participants
WHERE {REGION} = 'Europe' AND match_id IN (SELECT match_id FROM match_headers WHERE game_mode = 'CLASSIC')
GROUP BY 1 HAVING games >= 10"""

DUPLICATE_KEYS = """
SELECT *, rows_count - unique_key_count AS duplicate_key_count FROM (
    SELECT 'players', count(*), count(DISTINCT puuid) FROM players UNION ALL
    SELECT 'match_headers', count(*), count(DISTINCT match_id) FROM match_headers UNION ALL
    SELECT 'participants', count(*), count(DISTINCT match_id || '|' || puuid) FROM participants
) AS audits(table_name, rows_count, unique_key_count)"""

ORPHAN_ROWS = """
SELECT 'participants_without_match' AS check_name, count(*) AS problem_rows
FROM participants ANTI JOIN match_headers USING (match_id)
UNION ALL
SELECT 'participants_without_player', count(*) FROM participants ANTI JOIN players USING (puuid)"""

PARTICIPANTS_PER_MATCH = """
WITH sizes AS (SELECT count(*) AS participants_count FROM participants GROUP BY match_id)
SELECT participants_count, count(*) AS matches_count FROM sizes GROUP BY 1 ORDER BY 1"""

DATA_QUALITY_AUDIT = """
WITH parts AS (
    SELECT match_id, match_headers AS header FROM match_headers
    UNION ALL BY NAME
    SELECT match_id, participants AS seat, puuid, (puuid IN (SELECT puuid FROM players)) IS NOT TRUE AS stranger
    FROM participants)
SELECT match_id, count(header) AS match_rows, count(DISTINCT header) AS match_versions,
       count(seat) AS participant_rows, count(DISTINCT seat) AS distinct_participant_rows,
       count(DISTINCT puuid) AS players_count, count(*) FILTER (stranger) AS unknown_player_rows,
       match_id IS NOT NULL AND match_rows = 1 AND participant_rows = 10 AND distinct_participant_rows = 10
           AND unknown_player_rows = 0 AS sound
FROM parts GROUP BY match_id"""

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {place} AS column_pos,
               {len(TABLE_SCHEMAS[table])} AS columns_count, count(*) AS rows_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
        FROM {table}"""
    for table in STORED_TABLES
    for place, column in enumerate(TABLE_SCHEMAS[table].names, start=1)
)

VALUE_COUNTS = """
SELECT champion, count(*) AS cnt FROM participants WHERE champion IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""
