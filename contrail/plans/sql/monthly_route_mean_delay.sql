-- Flights and mean arrival delay per calendar month and directed route.
SELECT CAST(year(dep_date) AS INTEGER) AS year, CAST(month(dep_date) AS INTEGER) AS month,
       origin, dest, count(*) AS flights, avg(arr_delay) AS mean_arr_delay
FROM flights
WHERE dep_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY ALL
