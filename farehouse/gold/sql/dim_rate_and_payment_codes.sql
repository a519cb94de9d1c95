WITH uses AS (
    SELECT 'rate_code' AS dimension_name, ratecodeid AS code, 1 AS n FROM trips
    UNION ALL SELECT 'payment_type', payment_type, 1 FROM trips
    UNION ALL VALUES ('rate_code', NULL, 0), ('payment_type', NULL, 0)
)
SELECT dimension_name, if(code IS NULL, -1, row_number() OVER (PARTITION BY dimension_name ORDER BY code)) AS code_sk,
       code, sum(n)::BIGINT AS trip_count
FROM uses
GROUP BY dimension_name, code
