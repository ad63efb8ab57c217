-- Per directed route, up to 10 airlines by lowest mean arrival delay; ties by code.
WITH means AS (
    SELECT origin, dest, airline, avg(arr_delay) AS mean
    FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND airline IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY origin, dest, airline
)
SELECT origin, dest, list(airline ORDER BY mean, airline)[1:10] AS carrier_rank
FROM means
GROUP BY origin, dest
