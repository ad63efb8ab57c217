-- Batch form of the running departures per flight date and origin.
WITH lines AS (
    SELECT string_split(decode(value), ',') AS f FROM flight_events
)
SELECT TRY_CAST(f[2] AS DATE) AS dep_date, f[5] AS airport, count(*) AS departures
FROM lines
WHERE regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[2] AS DATE) IS NOT NULL
  AND f[5] IS NOT NULL AND f[5] <> 'false' AND f[5] <> ''
GROUP BY ALL
