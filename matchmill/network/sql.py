"""What the exact network jobs return with their default arguments, in DuckDB SQL. The tests compare the two."""

PREMADE_GROUPS = """
WITH RECURSIVE
    seats AS (SELECT DISTINCT match_id, win, puuid FROM participants WHERE puuid <> 'BOT'),
    links AS (
        SELECT a.puuid, b.puuid AS partner FROM seats AS a JOIN seats AS b USING (match_id, win)
        WHERE a.puuid <> b.puuid GROUP BY 1, 2 HAVING count(DISTINCT match_id) >= 3),
    reachable(puuid, origin) AS (
        SELECT puuid, puuid FROM links GROUP BY puuid HAVING puuid < min(partner)
        UNION
        SELECT partner, origin FROM reachable JOIN links USING (puuid) WHERE origin < partner),
    members AS (SELECT puuid, min(origin) AS group_id FROM reachable GROUP BY 1)
SELECT puuid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, partners
FROM members JOIN (SELECT puuid, count(*) AS partners FROM links GROUP BY 1) USING (puuid)"""

CRAWL_REACH = """
WITH RECURSIVE
    seats AS (SELECT DISTINCT match_id, puuid FROM participants WHERE match_id IS NOT NULL AND puuid <> 'BOT'),
    reached(puuid, hops) USING KEY (puuid) AS (
        SELECT DISTINCT puuid, 0 FROM seats
        WHERE puuid IN (SELECT unnest(entries).puuid FROM ladders WHERE queue = 'RANKED_SOLO_5x5')
        UNION ALL
        SELECT DISTINCT other.puuid, hops + 1
        FROM reached JOIN seats USING (puuid) JOIN seats AS other USING (match_id)
        WHERE other.puuid NOT IN (SELECT puuid FROM recurring.reached))
SELECT DISTINCT puuid, hops FROM seats LEFT JOIN reached USING (puuid)"""
