-- Banner line, then the top 10 airports of the message log as `airport: count`.
WITH f AS (
    SELECT string_split(decode(value), ',') AS f FROM flight_events
), ends AS (
    SELECT f[5] AS airport FROM f WHERE f[5] IS NOT NULL AND f[5] <> 'false' AND f[5] <> ''
    UNION ALL
    SELECT f[6] FROM f WHERE f[6] IS NOT NULL AND f[6] <> 'false' AND f[6] <> ''
), top AS (
    SELECT airport, count(*) AS n FROM ends GROUP BY airport ORDER BY n DESC, airport LIMIT 10
)
SELECT 0 AS position, '======' AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY n DESC, airport) AS INTEGER), airport || ': ' || n FROM top
