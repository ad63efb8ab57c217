-- Raw export rows (files *.csv, header row 1 skipped) as flight text lines.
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
SELECT concat_ws(',',
    CASE WHEN day_of_week IS NULL THEN 'false' WHEN contains(day_of_week, ',') THEN '"' || day_of_week || '"' ELSE day_of_week END,
    CASE WHEN dep_date IS NULL THEN 'false' WHEN contains(dep_date, ',') THEN '"' || dep_date || '"' ELSE dep_date END,
    CASE WHEN carrier IS NULL THEN 'false' WHEN contains(carrier, ',') THEN '"' || carrier || '"' ELSE carrier END,
    CASE WHEN flight_num IS NULL THEN 'false' WHEN contains(flight_num, ',') THEN '"' || flight_num || '"' ELSE flight_num END,
    CASE WHEN origin IS NULL THEN 'false' WHEN contains(origin, ',') THEN '"' || origin || '"' ELSE origin END,
    CASE WHEN dest IS NULL THEN 'false' WHEN contains(dest, ',') THEN '"' || dest || '"' ELSE dest END,
    CASE WHEN dep_time IS NULL THEN 'false' WHEN contains(dep_time, ',') THEN '"' || dep_time || '"' ELSE dep_time END,
    CASE WHEN dep_delay IS NULL THEN 'false' WHEN contains(dep_delay, ',') THEN '"' || dep_delay || '"' ELSE dep_delay END,
    CASE WHEN arr_time IS NULL THEN 'false' WHEN contains(arr_time, ',') THEN '"' || arr_time || '"' ELSE arr_time END,
    CASE WHEN arr_delay IS NULL THEN 'false' WHEN contains(arr_delay, ',') THEN '"' || arr_delay || '"' ELSE arr_delay END) AS line
FROM raw
