-- Flights and mean arrival delay per departure date and airline.
SELECT dep_date, airline AS carrier, count(*) AS flights, avg(arr_delay) AS mean_arr_delay
FROM flights
WHERE dep_date IS NOT NULL AND airline IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY dep_date, airline
