-- Batch form of the running top 10 airports over the message stream.
WITH lines AS (
    SELECT string_split(decode(value), ',') AS f FROM flight_events
), mentions AS (
    SELECT f[5] AS airport, 'dep' AS role FROM lines WHERE f[5] IS NOT NULL AND f[5] <> 'false' AND f[5] <> ''
    UNION ALL
    SELECT f[6], 'arr' FROM lines WHERE f[6] IS NOT NULL AND f[6] <> 'false' AND f[6] <> ''
), counts AS (
    SELECT airport, count(*) AS flights FROM mentions GROUP BY airport
)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport) AS INTEGER) AS rank, airport, flights
FROM counts ORDER BY flights DESC, airport LIMIT 10
