-- Batch form of the running departures and arrivals per airport.
WITH lines AS (
    SELECT string_split(decode(value), ',') AS f FROM flight_events
), mentions AS (
    SELECT f[5] AS airport, 'dep' AS role FROM lines WHERE f[5] IS NOT NULL AND f[5] <> 'false' AND f[5] <> ''
    UNION ALL
    SELECT f[6], 'arr' FROM lines WHERE f[6] IS NOT NULL AND f[6] <> 'false' AND f[6] <> ''
)
SELECT airport, count(*) FILTER (WHERE role = 'dep') AS departures, count(*) FILTER (WHERE role = 'arr') AS arrivals
FROM mentions GROUP BY airport
