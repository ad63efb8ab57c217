-- Services with their scheduled times and the days they flew.
WITH scheduled AS (
    SELECT *,
           floor(((dep_time // 100 * 60 + dep_time % 100 - dep_delay) % 1440 + 1440) % 1440)::INT AS dep,
           floor(((arr_time // 100 * 60 + arr_time % 100 - arr_delay) % 1440 + 1440) % 1440)::INT AS arr
    FROM flights
    WHERE dep_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND dep_time IS NOT NULL
      AND dep_delay IS NOT NULL AND arr_time IS NOT NULL AND arr_delay IS NOT NULL
      AND airline IS NOT NULL AND number IS NOT NULL
)
SELECT airline AS carrier, number AS flight_num, origin, dest, dep // 60 * 100 + dep % 60 AS sched_dep,
       arr // 60 * 100 + arr % 60 AS sched_arr, min(dep_date) AS first_date, max(dep_date) AS last_date,
       count(DISTINCT dep_date) AS days,
       array_to_string(list_sort(list(DISTINCT isodow(dep_date)::VARCHAR)), '') AS weekdays
FROM scheduled
GROUP BY airline, number, origin, dest, dep, arr
