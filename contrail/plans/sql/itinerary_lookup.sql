-- Two-leg 2008 trips from the busiest airport (departures plus arrivals) ending at the
-- second busiest.
WITH ends AS (
    SELECT origin AS airport FROM flights WHERE origin IS NOT NULL
    UNION ALL
    SELECT dest FROM flights WHERE dest IS NOT NULL
), busiest AS (
    SELECT airport, row_number() OVER (ORDER BY count(*) DESC, airport) AS pos
    FROM ends GROUP BY airport
), am AS (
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
SELECT am.dep_date, am.origin, am.dest AS via, pm.dest AS dest,
       am.airline AS leg1_carrier, am.number AS leg1_flight_num,
       pm.airline AS leg2_carrier, pm.number AS leg2_flight_num
FROM am JOIN pm ON am.dest = pm.origin AND pm.dep_date = am.dep_date + INTERVAL 2 DAY
WHERE am.origin = (SELECT airport FROM busiest WHERE pos = 1)
  AND pm.dest = (SELECT airport FROM busiest WHERE pos = 2)
