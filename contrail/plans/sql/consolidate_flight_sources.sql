-- Each different record of the exports, flight files and message log once, with the sources that hold it.
WITH raw AS (
    SELECT nullif(replace(day_of_week, '"', ''), '') AS day_of_week,
           nullif(replace(fl_date, '"', ''), '') AS dep_date,
           nullif(replace(unique_carrier, '"', ''), '') AS carrier,
           nullif(replace(fl_num, '"', ''), '') AS flight_num,
           nullif(replace(origin, '"', ''), '') AS origin,
           nullif(replace(dest, '"', ''), '') AS dest,
           nullif(replace(dep_time, '"', ''), '') AS dep_time,
           nullif(replace(dep_delay, '"', ''), '') AS dep_delay,
           nullif(replace(arr_time, '"', ''), '') AS arr_time,
           nullif(replace(arr_delay, '"', ''), '') AS arr_delay
    FROM ontime_export
    WHERE src_row <> 1
), lines AS (
    SELECT 'files' AS source, string_split(line, ',') AS f
    FROM flight_files
    WHERE starts_with(regexp_extract(path, '[^/]*$'), 'flights_')
    UNION ALL
    SELECT 'log', string_split(decode(value), ',') FROM flight_events
), records AS (
SELECT source,
       CASE WHEN f[1] <> 'false' THEN CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END END AS day_of_week,
       CASE WHEN f[2] <> 'false' THEN CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[2] AS DATE) END END AS dep_date,
       CASE WHEN f[3] <> 'false' THEN CASE WHEN f[3] <> '' THEN f[3] END END AS carrier,
       CASE WHEN f[4] <> 'false' THEN CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END END AS flight_num,
       CASE WHEN f[5] <> 'false' THEN CASE WHEN f[5] <> '' THEN f[5] END END AS origin,
       CASE WHEN f[6] <> 'false' THEN CASE WHEN f[6] <> '' THEN f[6] END END AS dest,
       CASE WHEN f[7] <> 'false' THEN CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END END AS dep_time,
       CASE WHEN f[8] <> 'false' THEN CASE WHEN regexp_full_match(f[8], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[8]) AS DOUBLE) END END AS dep_delay,
       CASE WHEN f[9] <> 'false' THEN CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END END AS arr_time,
       CASE WHEN f[10] <> 'false' THEN CASE WHEN regexp_full_match(f[10], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[10]) AS DOUBLE) END END AS arr_delay
FROM lines
WHERE len(f) = 10
  AND (f[1] = 'false' OR (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL))
  AND (f[2] = 'false' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[2] AS DATE) IS NOT NULL))
  AND (f[3] = 'false' OR (f[3] <> ''))
  AND (f[4] = 'false' OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
  AND (f[5] = 'false' OR (f[5] <> ''))
  AND (f[6] = 'false' OR (f[6] <> ''))
  AND (f[7] = 'false' OR (regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL))
  AND (f[8] = 'false' OR (regexp_full_match(f[8], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))
  AND (f[9] = 'false' OR (regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL))
  AND (f[10] = 'false' OR (regexp_full_match(f[10], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))
UNION ALL
SELECT 'exports', CASE WHEN regexp_full_match(day_of_week, '[+-]?[0-9]+') THEN TRY_CAST(day_of_week AS INTEGER) END AS day_of_week,
       CASE WHEN regexp_full_match(dep_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dep_date AS DATE) END AS dep_date,
       CASE WHEN carrier <> '' THEN carrier END AS carrier,
       CASE WHEN regexp_full_match(flight_num, '[+-]?[0-9]+') THEN TRY_CAST(flight_num AS INTEGER) END AS flight_num,
       CASE WHEN origin <> '' THEN origin END AS origin,
       CASE WHEN dest <> '' THEN dest END AS dest,
       CASE WHEN regexp_full_match(dep_time, '[+-]?[0-9]+') THEN TRY_CAST(dep_time AS INTEGER) END AS dep_time,
       CASE WHEN regexp_full_match(dep_delay, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(dep_delay) AS DOUBLE) END AS dep_delay,
       CASE WHEN regexp_full_match(arr_time, '[+-]?[0-9]+') THEN TRY_CAST(arr_time AS INTEGER) END AS arr_time,
       CASE WHEN regexp_full_match(arr_delay, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(arr_delay) AS DOUBLE) END AS arr_delay
FROM raw
)
SELECT day_of_week, dep_date, carrier, flight_num, origin, dest, dep_time, dep_delay + 0 AS dep_delay, arr_time,
       arr_delay + 0 AS arr_delay, bool_or(source = 'exports') AS in_exports, bool_or(source = 'files') AS in_files,
       bool_or(source = 'log') AS in_log
FROM records
GROUP BY ALL
