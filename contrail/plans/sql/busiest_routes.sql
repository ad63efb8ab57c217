-- Top 10 directed routes by flights; ties by origin then destination.
WITH counts AS (
    SELECT origin, dest, count(*) AS flights
    FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY origin, dest
)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin, dest) AS INTEGER) AS rank, origin, dest, flights
FROM counts
ORDER BY flights DESC, origin, dest
LIMIT 10
