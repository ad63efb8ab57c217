-- Typed flights as flight text lines with `false` for missing values.
SELECT concat_ws(',',
    coalesce(CAST(day_of_week AS VARCHAR), 'false'),
    coalesce(CAST(dep_date AS VARCHAR), 'false'),
    coalesce(CASE WHEN contains(airline, ',') OR contains(airline, '"') THEN '"' || replace(airline, '"', '""') || '"' ELSE airline END, 'false'),
    coalesce(CAST(number AS VARCHAR), 'false'),
    coalesce(CASE WHEN contains(origin, ',') OR contains(origin, '"') THEN '"' || replace(origin, '"', '""') || '"' ELSE origin END, 'false'),
    coalesce(CASE WHEN contains(dest, ',') OR contains(dest, '"') THEN '"' || replace(dest, '"', '""') || '"' ELSE dest END, 'false'),
    coalesce(printf('%04d', dep_time), 'false'),
    coalesce(printf('%.2f', dep_delay), 'false'),
    coalesce(printf('%04d', arr_time), 'false'),
    coalesce(printf('%.2f', arr_delay), 'false')) AS line
FROM flights
