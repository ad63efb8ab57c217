-- Top 10 airports by non-null origin plus destination mentions; ties by code.
WITH ends AS (
    SELECT origin AS airport FROM flights WHERE origin IS NOT NULL
    UNION ALL
    SELECT dest FROM flights WHERE dest IS NOT NULL
), counts AS (
    SELECT airport, count(*) AS flights FROM ends GROUP BY airport
)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport) AS INTEGER) AS rank, airport, flights
FROM counts
ORDER BY flights DESC, airport
LIMIT 10
