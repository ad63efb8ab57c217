-- Per airline value (NULL included): flights, missing departure delays, missing arrival
-- delays only, and complete rows.
SELECT airline AS carrier, count(*) AS flights,
       count(*) FILTER (WHERE dep_delay IS NULL) AS no_dep_delay,
       count(*) FILTER (WHERE dep_delay IS NOT NULL AND arr_delay IS NULL) AS no_arr_delay_only,
       count(*) FILTER (WHERE day_of_week IS NOT NULL AND dep_date IS NOT NULL AND airline IS NOT NULL
                          AND number IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
                          AND dep_time IS NOT NULL AND dep_delay IS NOT NULL AND arr_time IS NOT NULL
                          AND arr_delay IS NOT NULL) AS complete
FROM flights
GROUP BY airline
