"""What the exact analyses return with their default arguments, in DuckDB SQL. The tests compare the two."""

from matchmill.facts_sql import (
    DISTINCT_PARTICIPANTS,
    GAMES,
    PICKS,
    REGION,
    LADDER_OBSERVATIONS,
    WIN_RATE,
    WINS,
)
from matchmill.ingest.sql import DEDUPLICATED_DOCUMENTS, json_list, json_value
from matchmill.sources.schemas import METRICS

REGION_TOP_CHAMPIONS = f"""
SELECT region, row_number() OVER (PARTITION BY region ORDER BY games DESC, champion)::INT AS pick_rank, champion, games,
       100 * games / sum(games) OVER (PARTITION BY region) AS pick_share,
       100 * sum(games) OVER (PARTITION BY champion) / sum(games) OVER () AS overall_share, win_rate
FROM (SELECT {REGION} AS region, champion, count(*) AS games, {WIN_RATE} AS win_rate FROM {DISTINCT_PARTICIPANTS}
      WHERE match_id IS NOT NULL AND champion IS NOT NULL GROUP BY 1, 2)
QUALIFY pick_rank <= 10"""

CHAMPION_PATCH_TRENDS = f"""
WITH patches AS (
         SELECT match_id, min([TRY_CAST(parts[1] AS INT), TRY_CAST(parts[2] AS INT)]) AS patch
         FROM (SELECT match_id, string_split(game_version, '.') AS parts FROM match_headers)
         WHERE parts[1] SIMILAR TO '[0-9]{{1,9}}' AND parts[2] SIMILAR TO '[0-9]{{1,9}}' GROUP BY 1),
     picks AS (SELECT * FROM {PICKS} JOIN patches USING (match_id)),
     sizes AS (SELECT patch, count(DISTINCT match_id) AS matches FROM picks GROUP BY 1),
     rates AS (
         SELECT patch, champion, count(*) AS games, 100 * count(DISTINCT match_id) / matches AS pick_rate,
                {WIN_RATE} AS win_rate
         FROM picks JOIN sizes USING (patch) GROUP BY patch, champion, matches)
SELECT patch[1] AS major, patch[2] AS minor, champion, games, pick_rate, win_rate,
       pick_rate - lag(pick_rate) OVER earlier AS pick_rate_change,
       win_rate - lag(win_rate) OVER earlier AS win_rate_change
FROM rates WINDOW earlier AS (PARTITION BY champion ORDER BY patch)"""

CHAMPION_WIN_RATE_BY_LENGTH = f"""
SELECT *, 100 * sum(wins) OVER (PARTITION BY champion) / sum(games) OVER (PARTITION BY champion) AS overall_win_rate
FROM (SELECT champion, least(10 * (seconds // 600), 40)::INT AS from_minute, count(*) AS games, {WINS} AS wins,
             {WIN_RATE} AS win_rate
      FROM {PICKS} JOIN (SELECT match_id, max(game_duration) AS seconds FROM match_headers GROUP BY 1) USING (match_id)
      WHERE seconds > 0 GROUP BY 1, 2)"""

CHAMPION_MATCHUPS = f"""
SELECT champion, opponent, count(*) AS games, {WINS} AS wins, {WIN_RATE} AS win_rate
FROM {PICKS} JOIN {PICKS} AS other(match_id, opponent, other_win) USING (match_id)
WHERE win <> other_win AND champion <> opponent GROUP BY 1, 2 HAVING games >= 10"""

CHAMPION_SYNERGY = f"""
WITH picks AS (SELECT *, 100 * avg(win::INT) OVER (PARTITION BY champion) AS own_rate FROM {PICKS})
SELECT a.champion AS champion_a, b.champion AS champion_b, count(*) AS games, {WINS} AS wins, {WIN_RATE} AS win_rate,
       max(a.own_rate + b.own_rate) / 2 AS expected_win_rate
FROM picks AS a JOIN picks AS b USING (match_id, win) WHERE a.champion < b.champion GROUP BY 1, 2 HAVING games >= 10"""

FREQUENT_TEAM_CORES = f"""
WITH teams AS (SELECT win, list_sort(list(champion)) AS team FROM {PICKS} GROUP BY match_id, win HAVING count(*) = 5),
     cores AS (
         SELECT win, [team[i + 1] FOR i IN range(5) IF (mask >> i) & 1 = 1] AS core
         FROM (SELECT *, unnest(range(32)) AS mask FROM teams) WHERE bit_count(mask) >= 3)
SELECT core[1] AS champion_1, core[2] AS champion_2, core[3] AS champion_3, core[4] AS champion_4,
       core[5] AS champion_5, len(core)::INT AS core_size, count(*) AS games, {WIN_RATE} AS win_rate
FROM cores GROUP BY core HAVING games >= 3 AND 10000 * games >= (SELECT count(*) FROM teams)"""

_DOCUMENT_PARTICIPANTS = f"""(
    SELECT match_id, game_mode, {json_value("e", "championName", "VARCHAR")} AS champion,
           {json_value("e", "teamPosition", "VARCHAR")} AS team_position, {json_value("e", "win", "BOOLEAN")} AS win,
           {json_value("e", "teamId", "BIGINT")} AS team_id, {json_value("e", "kills", "BIGINT")} AS kills,
           {json_value("e", "goldEarned", "BIGINT")} AS gold,
           {json_value("e", "totalMinionsKilled", "BIGINT")} AS minions
    FROM (SELECT match_id, game_mode, unnest(elements) AS e FROM {DEDUPLICATED_DOCUMENTS}))"""

ROLE_DISTRIBUTION = f"""
SELECT champion, coalesce(nullif(team_position, ''), 'NONE') AS role_name, count(*) AS games,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY champion) AS role_share, {WIN_RATE} AS win_rate,
       avg(minions) AS avg_minions
FROM {_DOCUMENT_PARTICIPANTS} WHERE champion IS NOT NULL GROUP BY 1, 2"""

TEAM_RESULTS = f"""
SELECT {REGION} AS region, game_mode, team_id, count(*) AS games, {WINS} AS wins, {WIN_RATE} AS win_rate,
       avg(coalesce(kills, 0)) AS avg_kills, avg(coalesce(gold, 0)) AS avg_gold
FROM (SELECT match_id, game_mode, team_id, bool_or(win) AS win, sum(kills) AS kills, sum(gold) AS gold
      FROM {_DOCUMENT_PARTICIPANTS} WHERE team_id IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1, 2, 3"""

OBJECTIVE_WIN_RATES = f"""
WITH teams AS (SELECT unnest({json_list("doc", "info.teams")}) AS team FROM {DEDUPLICATED_DOCUMENTS}),
     seen AS (
         SELECT entry.key AS objective, {json_value("entry.value", "kills", "BIGINT")} AS taken,
                {json_value("entry.value", "first", "BOOLEAN")} IS TRUE AS took_first,
                {json_value("team", "win", "BOOLEAN")} AS win
         FROM (SELECT team,
                      unnest(map_entries(TRY_CAST(json_extract(team, '$.objectives') AS MAP(TEXT, JSON)))) AS entry
               FROM teams WHERE json_type(team, '$.objectives') = 'OBJECT'))
SELECT objective, taken, took_first, count(*) AS teams_count, {WINS} AS wins, {WIN_RATE} AS win_rate
FROM seen WHERE win IS NOT NULL AND taken IS NOT NULL GROUP BY 1, 2, 3"""

GOLD_LEAD_WIN_RATE = f"""
SELECT (abs(lead) // 1000 * 1000)::BIGINT AS lead_from, count(*) AS matches_count,
       count(*) FILTER (lead > 0) AS richer_wins, 100 * richer_wins / matches_count AS win_rate
FROM (SELECT sum(gold_earned) FILTER (win) - sum(gold_earned) FILTER (NOT win) AS lead
      FROM {DISTINCT_PARTICIPANTS} WHERE match_id IS NOT NULL GROUP BY match_id
      HAVING count(*) = 10 AND count(gold_earned) = 10 AND count(win) = 10 AND {WINS} = 5)
WHERE lead <> 0 GROUP BY 1"""

METRIC_WIN_CORRELATION = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, count(*) AS rows_count, avg({metric}) FILTER (win) AS mean_won,
               avg({metric}) FILTER (NOT win) AS mean_lost, nullif(corr({metric}, win::INT), 'NaN') AS correlation
        FROM {DISTINCT_PARTICIPANTS} WHERE {metric} IS NOT NULL AND win IS NOT NULL"""
    for metric in METRICS
)

PERFORMANCE_OUTLIERS = f"""
WITH used AS (
         SELECT match_id, puuid, champion, total_damage_to_champions AS damage FROM {DISTINCT_PARTICIPANTS}
         WHERE damage IS NOT NULL),
     quartiles AS (
         SELECT champion, sorted[(len(sorted) + 3) // 4] AS q1, sorted[(3 * len(sorted) + 3) // 4] AS q3
         FROM (SELECT champion, list_sort(list(damage)) AS sorted FROM used GROUP BY 1 HAVING count(*) >= 10))
SELECT * FROM used JOIN quartiles USING (champion)
WHERE damage NOT BETWEEN q1 - 3 * (q3::HUGEINT - q1) AND q3 + 3 * (q3::HUGEINT - q1)"""

DAMAGE_GOLD_REGRESSION = f"""
SELECT champion, count(*) AS games, nullif(regr_slope(damage, gold), 'NaN') AS slope,
       nullif(regr_intercept(damage, gold), 'NaN') AS intercept, nullif(corr(damage, gold) ** 2, 'NaN') AS r_squared
FROM (SELECT champion, gold_earned AS gold, total_damage_to_champions AS damage FROM {DISTINCT_PARTICIPANTS})
WHERE COLUMNS(*) IS NOT NULL GROUP BY 1 HAVING games >= 10"""

BEST_PLAYERS_BY_REGION = f"""
SELECT region, row_number() OVER (PARTITION BY region ORDER BY kda DESC, puuid)::INT AS kda_rank, * EXCLUDE (region)
FROM (SELECT {REGION} AS region, puuid, count(DISTINCT match_id) AS games,
             sum(coalesce(kills, 0) + coalesce(assists, 0)) / nullif(sum(deaths), 0) AS kda, {WIN_RATE} AS win_rate
      FROM {DISTINCT_PARTICIPANTS} WHERE match_id IS NOT NULL AND puuid IS NOT NULL
      GROUP BY 1, 2 HAVING games >= 5 AND sum(deaths) > 0)
QUALIFY kda_rank <= 30"""

PLAYER_CHAMPION_POOL = """
SELECT puuid, sum(times)::BIGINT AS picks, count(*) AS champions_count,
       first(champion ORDER BY times DESC, champion) AS main_champion, 100 * max(times) / sum(times) AS main_share
FROM (SELECT puuid, champion, count(DISTINCT match_id) AS times FROM participants GROUP BY 1, 2)
WHERE puuid IS NOT NULL AND champion IS NOT NULL AND times > 0 GROUP BY 1"""

_PLAYER_GAME_WINDOW = (
    "WINDOW in_order AS (PARTITION BY puuid ORDER BY start_time, match_id)"
)

PLAYER_RECENT_FORM = f"""
SELECT puuid, match_id, row_number() OVER in_order AS game_number, start_time, won,
       100 * avg(won::INT) OVER (in_order ROWS 9 PRECEDING) AS recent_win_rate,
       100 * avg(won::INT) OVER in_order AS career_win_rate
FROM {GAMES} {_PLAYER_GAME_WINDOW}"""

PLAYER_STREAKS = f"""
WITH turns AS (SELECT *, won IS DISTINCT FROM lag(won) OVER in_order AS turned FROM {GAMES} {_PLAYER_GAME_WINDOW}),
     numbered AS (SELECT *, sum(turned::INT) OVER in_order AS run FROM turns {_PLAYER_GAME_WINDOW}),
     runs AS (SELECT puuid, run, won, count(*) AS size FROM numbered GROUP BY ALL)
SELECT puuid, sum(size)::BIGINT AS games, max(if(won, size, 0)) AS longest_win_streak,
       max(if(won, 0, size)) AS longest_loss_streak, arg_max(if(won, size, -size), run) AS current_streak
FROM runs GROUP BY 1"""

PLAY_SESSIONS = f"""
WITH gaps AS (
         SELECT *, (epoch_ms(start_time) - epoch_ms(lag(start_time) OVER in_order) <= 90 * 60000) IS NOT TRUE AS opens
         FROM {GAMES} {_PLAYER_GAME_WINDOW}),
     numbered AS (SELECT *, (sum(opens::INT) OVER in_order)::BIGINT AS session_number FROM gaps {_PLAYER_GAME_WINDOW})
SELECT puuid, session_number, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS games,
       count(*) FILTER (won) AS wins
FROM numbered GROUP BY 1, 2"""

WEEKLY_RETENTION = f"""
WITH weeks AS (SELECT DISTINCT puuid, date_trunc('week', start_time)::DATE AS week FROM {GAMES}),
     cohorts AS (
         SELECT puuid, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
         FROM weeks GROUP BY 1)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_players, cohort_size,
       100 * count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (puuid) GROUP BY 1, 2, cohort_size"""

LADDER_MOVEMENT = f"""
SELECT ladder_id, puuid, region, queue, fetched_at, league_points, place,
       league_points - lag(league_points) OVER history AS points_change,
       place - lag(place) OVER history AS place_change, lead(fetched_at) OVER history AS valid_to
FROM (SELECT *, rank() OVER (PARTITION BY ladder_id ORDER BY league_points DESC)::INT AS place FROM {LADDER_OBSERVATIONS})
WINDOW history AS (PARTITION BY region, queue, puuid ORDER BY fetched_at, ladder_id)"""

POINTS_AT_MATCH_TIME = f"""
WITH seen AS (
    SELECT puuid, fetched_at, arg_max(league_points, ladder_id) AS league_points FROM {LADDER_OBSERVATIONS}
    WHERE queue = 'RANKED_SOLO_5x5' GROUP BY 1, 2)
SELECT games.puuid, match_id, start_time, league_points, fetched_at AS points_seen_at
FROM {GAMES} AS games ASOF LEFT JOIN seen ON games.puuid = seen.puuid AND start_time >= fetched_at"""

CHAMPION_BAN_RATES = """
WITH bans AS (
    FROM (SELECT match_id, unnest(team.bans) AS champion
          FROM (SELECT match_id, unnest(teams) AS team FROM match_headers_extract))
    WHERE COLUMNS(*) IS NOT NULL)
SELECT champion, count(DISTINCT match_id) AS banned_in,
       100 * banned_in / (SELECT count(DISTINCT match_id) FROM bans) AS ban_rate
FROM bans GROUP BY 1"""

ITEM_WIN_RATES = f"""
SELECT item_id, count(*) AS games, count(DISTINCT champion) AS champions_count, {WIN_RATE} AS win_rate
FROM (SELECT DISTINCT match_id, puuid, champion, win, unnest(item_ids) AS item_id FROM participants_extract)
WHERE match_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1"""

TEAM_SCOREBOARDS = """
SELECT *, (gold - sum(gold) OVER (PARTITION BY match_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                                  EXCLUDE CURRENT ROW))::BIGINT AS gold_lead
FROM (SELECT match_id, team_id, count(*) AS participant_rows,
             coalesce(string_agg(DISTINCT champion, '|' ORDER BY champion), '') AS lineup, bool_or(win) IS TRUE AS won,
             coalesce(sum(COLUMNS('^(kills|deaths|assists|gold|damage|vision_score)$')), 0)::BIGINT
      FROM (SELECT DISTINCT * FROM participants_extract)
      WHERE match_id IS NOT NULL AND team_id IS NOT NULL GROUP BY 1, 2)
QUALIFY team_id = 100"""
