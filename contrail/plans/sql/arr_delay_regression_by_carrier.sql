-- Per airline, ordinary least squares of arrival delay on departure delay.
WITH stats AS (
    SELECT airline AS carrier, count(*) AS flights, avg(dep_delay) AS mx, avg(arr_delay) AS my,
           var_pop(dep_delay) AS vx, var_pop(arr_delay) AS vy, covar_pop(dep_delay, arr_delay) AS cxy
    FROM flights
    WHERE airline IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY airline
)
SELECT carrier, flights,
       CASE WHEN vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 AND vy > 0 THEN 1 - (vy - cxy * cxy / vx) / vy END AS r2
FROM stats
