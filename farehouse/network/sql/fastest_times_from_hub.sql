WITH RECURSIVE rides AS (
    SELECT pulocationid AS source, dolocationid AS target, floor(seconds)::BIGINT AS whole_seconds
    FROM {{filed_trips}}
    WHERE pulocationid <> dolocationid AND floor(seconds) BETWEEN 60 AND 10800
), legs AS (
    SELECT source, target, list_sort(list(whole_seconds))[(count(*) + 1) // 2] AS leg_seconds FROM rides GROUP BY ALL
), paths (location_id, cost) USING KEY (location_id) AS (
    (SELECT source, [0, 0]::BIGINT[] FROM rides GROUP BY source ORDER BY count(*) DESC, source LIMIT 1)
    UNION ALL
    SELECT target, min([changed.cost[1] + leg_seconds, changed.cost[2] + 1]) AS offer
    FROM paths changed
    JOIN legs ON source = changed.location_id
    LEFT JOIN recurring.paths known ON known.location_id = target
    GROUP BY target, known.cost
    HAVING known.cost IS NULL OR offer < known.cost
)
SELECT location_id, cost[1] AS travel_seconds, cost[2]::INT AS leg_count FROM paths
