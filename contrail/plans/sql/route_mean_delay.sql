-- Mean arrival delay per route over complete rows, rounded to 4 places from the binary double.
WITH complete AS (
    SELECT * FROM flights
    WHERE day_of_week IS NOT NULL AND dep_date IS NOT NULL AND airline IS NOT NULL
      AND number IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
      AND dep_time IS NOT NULL AND dep_delay IS NOT NULL AND arr_time IS NOT NULL
      AND arr_delay IS NOT NULL
)
SELECT origin AS source, dest AS destination,
       CAST(printf('%.4f', sum(arr_delay) / count(arr_delay)) AS DECIMAL(18, 4)) AS mean_arrival_delay
FROM complete
GROUP BY origin, dest
