-- Lowest arrival delay and flights with one, per date and directed route.
SELECT dep_date, origin, dest, min(arr_delay) AS min_arr_delay, count(*) AS flights
FROM flights
WHERE dep_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY dep_date, origin, dest
