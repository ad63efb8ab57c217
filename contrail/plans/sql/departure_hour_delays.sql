-- Flights and mean departure delay per hour of departure; 2400 counts as hour 0.
SELECT CAST(CASE WHEN floor(dep_time / 100) = 24 THEN 0 ELSE floor(dep_time / 100) END AS INTEGER) AS hour,
       count(*) AS flights, avg(dep_delay) AS mean_dep_delay
FROM flights
WHERE dep_time IS NOT NULL
GROUP BY 1
