SELECT pulocationid, borough, sum(fare)::DOUBLE AS total_fare_amount,
       row_number() OVER ranking AS overall_rank,
       row_number() OVER (PARTITION BY borough ORDER BY sum(fare) DESC, pulocationid) AS borough_rank,
       (sum(sum(fare)) OVER ranking)::DOUBLE / nullif(sum(sum(fare)) OVER (), 0)::DOUBLE AS cumulative_share
FROM {{borough_trips}}
WHERE pulocationid IS NOT NULL
GROUP BY pulocationid, borough
WINDOW ranking AS (ORDER BY sum(fare) DESC, pulocationid)
