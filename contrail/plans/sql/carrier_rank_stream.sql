-- Batch form of the running 10 carriers with the lowest mean arrival delay.
WITH lines AS (
    SELECT decode(value) AS line, string_split(decode(value), ',') AS f FROM flight_events
), complete AS (
    SELECT f[3] AS carrier, f[5] AS origin, f[6] AS dest,
           TRY_CAST(trim(f[8]) AS DOUBLE) AS dep_delay, TRY_CAST(trim(f[10]) AS DOUBLE) AS arr_delay
    FROM lines
    WHERE NOT contains(line, 'false') AND len(f) >= 10
          AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
          AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[2] AS DATE) IS NOT NULL
          AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
          AND regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL
          AND regexp_full_match(f[8], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
          AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
          AND regexp_full_match(f[10], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
), means AS (
    SELECT carrier, sum(arr_delay) / count(*) AS mean_arr_delay FROM complete GROUP BY carrier
)
SELECT CAST(row_number() OVER (ORDER BY mean_arr_delay, carrier) AS INTEGER) AS rank, carrier, mean_arr_delay
FROM means ORDER BY mean_arr_delay, carrier LIMIT 10
