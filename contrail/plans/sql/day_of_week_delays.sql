-- Flights and mean delays per stored day of the week.
SELECT day_of_week, count(*) AS flights, avg(dep_delay) AS mean_dep_delay, avg(arr_delay) AS mean_arr_delay
FROM flights
WHERE day_of_week IS NOT NULL
GROUP BY day_of_week
