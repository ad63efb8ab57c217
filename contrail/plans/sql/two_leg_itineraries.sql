-- Two-leg trips of 2008: the least-delayed flights of a route's morning, then those of the
-- afternoon from where they land, two days later.  One pass labels each flight with its half of
-- the day and ranks it within half, date and route; equal delays share the first rank.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY half, dep_date, origin, dest ORDER BY arr_delay) AS place
    FROM (SELECT *, CASE WHEN dep_time < 1200 THEN 'morning' WHEN dep_time > 1200 THEN 'afternoon' END AS half FROM flights)
    WHERE half IS NOT NULL AND arr_delay IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
      AND dep_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31'
), best AS (
    SELECT half, dep_date, origin, dest, airline, number FROM ranked WHERE place = 1
)
SELECT one.dep_date, one.origin, one.dest AS via, two.dest,
       one.airline AS leg1_carrier, one.number AS leg1_flight_num,
       two.airline AS leg2_carrier, two.number AS leg2_flight_num
FROM best one, best two
WHERE one.half = 'morning' AND two.half = 'afternoon'
  AND two.origin = one.dest AND two.dep_date = one.dep_date + 2
