-- Every message with its ten typed flight fields; unusable fields are NULL.
WITH lines AS (
    SELECT "partition", "offset", "timestamp" AS publish_time, string_split(decode(value), ',') AS f
    FROM flight_events
)
SELECT "partition", "offset", publish_time,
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
