-- Per airline and calendar month: flights with an arrival delay, those under 15 minutes late,
-- and their share.
SELECT CAST(year(dep_date) AS INTEGER) AS year, CAST(month(dep_date) AS INTEGER) AS month,
       airline AS carrier, count(*) AS flights, count(*) FILTER (WHERE arr_delay < 15) AS on_time,
       count(*) FILTER (WHERE arr_delay < 15) / count(*) AS on_time_rate
FROM flights
WHERE dep_date IS NOT NULL AND airline IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY ALL
