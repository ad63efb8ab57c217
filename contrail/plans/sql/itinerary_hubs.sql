-- Per connecting airport, the number of two-leg 2008 itineraries through it and the number of
-- days with at least one (counted from the itineraries themselves).
WITH am AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY dep_date, origin, dest ORDER BY arr_delay) AS r
        FROM flights
        WHERE year(dep_date) = 2008 AND dep_time < 1200
          AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL)
    WHERE r = 1
), pm AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY dep_date, origin, dest ORDER BY arr_delay) AS r
        FROM flights
        WHERE year(dep_date) = 2008 AND dep_time > 1200
          AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL)
    WHERE r = 1
)
SELECT am.dest AS via, count(*) AS itineraries, CAST(count(DISTINCT pm.dep_date) AS INTEGER) AS days
FROM am JOIN pm ON am.dest = pm.origin AND pm.dep_date = am.dep_date + INTERVAL 2 DAY
GROUP BY am.dest
