-- Banner line, then the 10 carriers with the lowest mean arrival delay over complete
-- message lines, as `carrier: mean` with six decimals.
WITH f AS (
    SELECT decode(value) AS line, string_split(decode(value), ',') AS f FROM flight_events
), complete AS (
    SELECT f[3] AS carrier, TRY_CAST(trim(f[10]) AS DOUBLE) AS arr_delay
    FROM f
    WHERE NOT contains(line, 'false') AND len(f) >= 10
      AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
      AND regexp_full_match(f[7], '[+-]?[0-9]+') AND regexp_full_match(f[9], '[+-]?[0-9]+')
      AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
      AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
      AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[2] AS DATE) IS NOT NULL
      AND regexp_full_match(f[8], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
      AND regexp_full_match(f[10], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
), top AS (
    SELECT carrier, avg(arr_delay) AS m FROM complete GROUP BY carrier ORDER BY m, carrier LIMIT 10
)
SELECT 0 AS position, '======' AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY m, carrier) AS INTEGER), carrier || ': ' || printf('%.6f', m) FROM top
