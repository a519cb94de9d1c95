WITH RECURSIVE links AS (
    SELECT pulocationid AS source, dolocationid AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS share
    FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY pulocationid, dolocationid
), zones AS (
    SELECT location_id, count(*) OVER () AS n
    FROM (SELECT source AS location_id FROM links UNION SELECT target FROM links)
), scores AS (
    SELECT 0 AS step, location_id, 1 / n AS score FROM zones
    UNION ALL
    SELECT step + 1, location_id,
           0.15 / n + 0.85 * (coalesce(received, 0)
               + (SELECT coalesce(sum(score), 0) FROM scores WHERE location_id NOT IN (SELECT source FROM links)) / n)
    FROM scores
    JOIN zones USING (location_id)
    LEFT JOIN (SELECT target, sum(score * share) AS received FROM scores JOIN links ON source = location_id
               GROUP BY target)
        ON target = location_id
    WHERE step < 20
)
SELECT location_id, score FROM scores WHERE step = 20
