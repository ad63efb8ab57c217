-- Raw export rows (files *.csv, header row 1 skipped) as typed flights.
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
    WHERE ends_with(src_file, '.csv') AND src_row <> 1
)
SELECT CASE WHEN regexp_full_match(day_of_week, '[+-]?[0-9]+') THEN TRY_CAST(day_of_week AS INTEGER) END AS day_of_week,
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
