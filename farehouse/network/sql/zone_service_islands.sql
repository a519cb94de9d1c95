WITH RECURSIVE routes AS (
    SELECT pulocationid AS one, dolocationid AS other FROM trips
    WHERE pulocationid IN {{known_zones}} AND dolocationid IN {{known_zones}}
), links AS (
    SELECT one, other FROM routes UNION SELECT other, one FROM routes
), labels (location_id, island_id) USING KEY (location_id) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT other, min(changed.island_id)
    FROM labels changed
    JOIN links ON one = changed.location_id
    JOIN recurring.labels known ON known.location_id = other AND changed.island_id < known.island_id
    GROUP BY other
)
SELECT location_id, island_id, count(*) OVER (PARTITION BY island_id) AS island_size FROM labels
