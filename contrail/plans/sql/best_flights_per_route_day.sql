-- Per date and route in 2008, the morning flights with the lowest arrival delay, ties kept.
WITH rows AS (
    SELECT * FROM flights
    WHERE year(dep_date) = 2008 AND dep_time < 1200
      AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY dep_date, origin, dest ORDER BY arr_delay) AS r FROM rows
)
SELECT dep_date, origin, dest, airline AS carrier, number AS flight_num, dep_time, arr_delay
FROM ranked WHERE r = 1
