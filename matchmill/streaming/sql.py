"""DuckDB reference queries for each stream's output once all input is processed. Tests compare the two."""

from matchmill.facts_sql import (
    KDA,
    REGION,
    LADDER_OBSERVATIONS,
    START_TIME,
    WIN_RATE,
    WINS,
)
from matchmill.plans.sql import EXTRACTED_PARTICIPANTS, MERGED_MATCH_HEADERS

STREAM_INGEST_DOCUMENTS = EXTRACTED_PARTICIPANTS

STREAM_MERGE_EXTRACT = MERGED_MATCH_HEADERS

STREAM_MATCHES_BY_DAY = f"""
SELECT {REGION} AS region, {START_TIME}::DATE AS game_date, count(DISTINCT match_id) AS matches_count
FROM match_headers WHERE match_id IS NOT NULL GROUP BY 1, 2"""

STREAM_CHAMPION_STATS = f"""
SELECT champion, count(*) AS games, {WINS} AS wins, {WIN_RATE} AS win_rate, {KDA} AS kda,
       avg(gold_earned) AS avg_gold, avg(total_damage_to_champions) AS avg_damage
FROM participants GROUP BY 1"""

STREAM_FETCH_HEALTH = """
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS requests,
       count(*) FILTER (status = 200) AS served, count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status = 404) AS not_found, requests - served - rate_limited - not_found AS other_failures
FROM match_documents GROUP BY 1"""

STREAM_LADDER_STANDINGS = f"""
SELECT region, queue, puuid, last(league_points ORDER BY fetched_at, ladder_id) AS league_points,
       max(fetched_at) AS last_seen_at, max(league_points) AS peak_points, count(*) AS sightings
FROM {LADDER_OBSERVATIONS} GROUP BY 1, 2, 3"""

STREAM_UNFETCHED_MATCHES = """
SELECT DISTINCT history_id, match_id, puuid, make_timestamp(epoch_us(fetched_at)) AS listed_at
FROM (SELECT *, unnest(match_ids[1:10]) AS match_id FROM histories) AS listing
WHERE match_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM match_documents AS request
    WHERE request.match_id = listing.match_id AND status = 200
      AND epoch_us(request.fetched_at) <= epoch_us(listing.fetched_at) + 3600000000)"""
