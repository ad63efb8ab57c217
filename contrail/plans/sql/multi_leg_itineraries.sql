-- Three-leg 2008 trips: a least-delayed morning flight, then least-delayed afternoon flights,
-- each leaving the previous destination two days later; ties multiply.
WITH legs AS (
    SELECT *, CASE WHEN dep_time < 1200 THEN 'am' ELSE 'pm' END AS half
    FROM flights
    WHERE year(dep_date) = 2008 AND dep_time <> 1200
      AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
), best AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY half, dep_date, origin, dest ORDER BY arr_delay) AS r FROM legs)
    WHERE r = 1
), am AS (SELECT * FROM best WHERE half = 'am'), pm AS (SELECT * FROM best WHERE half = 'pm')
SELECT a.dep_date, a.origin, a.dest AS via1, b.dest AS via2, c.dest AS dest,
       a.airline AS leg1_carrier, a.number AS leg1_flight_num,
       b.airline AS leg2_carrier, b.number AS leg2_flight_num,
       c.airline AS leg3_carrier, c.number AS leg3_flight_num,
       a.arr_delay + b.arr_delay + c.arr_delay AS total_arr_delay
FROM am a
JOIN pm b ON b.origin = a.dest AND b.dep_date = a.dep_date + INTERVAL 2 DAY
JOIN pm c ON c.origin = b.dest AND c.dep_date = b.dep_date + INTERVAL 2 DAY
