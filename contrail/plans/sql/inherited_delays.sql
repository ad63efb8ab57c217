-- Departure delay per airport, and the part of it with which the aircraft had arrived.
WITH raw AS (
    SELECT nullif(replace(tail_num, '"', ''), '') AS tail_num, nullif(replace(fl_date, '"', ''), '') AS fl_date,
           nullif(replace(origin, '"', ''), '') AS origin, nullif(replace(dest, '"', ''), '') AS dest,
           replace(crs_dep_time, '"', '') AS crs_dep_time, replace(dep_delay, '"', '') AS dep_delay,
           replace(arr_delay, '"', '') AS arr_delay
    FROM ontime_export
    WHERE src_row <> 1
), flown AS (
    SELECT DISTINCT tail_num, fl_date, origin, dest,
           CASE WHEN regexp_full_match(crs_dep_time, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(crs_dep_time) AS DOUBLE) + 0 END AS crs_dep_time,
           CASE WHEN regexp_full_match(dep_delay, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(dep_delay) AS DOUBLE) + 0 END AS dep_delay,
           CASE WHEN regexp_full_match(arr_delay, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(arr_delay) AS DOUBLE) + 0 END AS arr_delay
    FROM raw
), clear_order AS (
    SELECT * FROM flown
    WHERE tail_num IS NOT NULL AND fl_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
      AND crs_dep_time IS NOT NULL AND dep_delay IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY tail_num, fl_date, crs_dep_time) = 1
), turns AS (
    SELECT origin, dep_delay, lag(dest) OVER day AS came_to, lag(arr_delay) OVER day AS came_late
    FROM clear_order
    WINDOW day AS (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time)
)
SELECT origin AS airport, count(*) AS turns, sum(greatest(dep_delay, 0)) AS delay_minutes,
       sum(greatest(least(came_late, dep_delay), 0)) AS inherited_minutes,
       CASE WHEN delay_minutes > 0 THEN inherited_minutes / delay_minutes END AS inherited_share
FROM turns
WHERE came_to = origin AND came_late IS NOT NULL
GROUP BY origin
