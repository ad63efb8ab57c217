-- The 10 airlines with the lowest mean arrival delay over rows with all ten columns present.
WITH complete AS (
    SELECT * FROM flights
    WHERE day_of_week IS NOT NULL AND dep_date IS NOT NULL AND airline IS NOT NULL
      AND number IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
      AND dep_time IS NOT NULL AND dep_delay IS NOT NULL AND arr_time IS NOT NULL
      AND arr_delay IS NOT NULL
), means AS (
    SELECT airline AS carrier, avg(arr_delay) AS mean_arr_delay FROM complete GROUP BY airline
)
SELECT CAST(row_number() OVER (ORDER BY mean_arr_delay, carrier) AS INTEGER) AS rank, carrier, mean_arr_delay
FROM means
ORDER BY mean_arr_delay, carrier
LIMIT 10
