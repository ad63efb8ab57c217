-- The 10 airlines with the lowest mean departure delay over rows that have one.
WITH means AS (
    SELECT airline AS carrier, avg(dep_delay) AS mean_dep_delay
    FROM flights WHERE airline IS NOT NULL AND dep_delay IS NOT NULL
    GROUP BY airline
)
SELECT CAST(row_number() OVER (ORDER BY mean_dep_delay, carrier) AS INTEGER) AS rank, carrier, mean_dep_delay
FROM means
ORDER BY mean_dep_delay, carrier
LIMIT 10
