-- Flights more than three population standard deviations above their route's mean
-- arrival delay.
WITH rows AS (
    SELECT * FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
), stats AS (
    SELECT origin, dest, avg(arr_delay) AS route_mean, stddev_pop(arr_delay) AS route_stddev
    FROM rows GROUP BY origin, dest
)
SELECT r.dep_date, r.airline AS carrier, r.number AS flight_num, r.origin, r.dest, r.arr_delay,
       s.route_mean, s.route_stddev
FROM rows r JOIN stats s ON r.origin = s.origin AND r.dest = s.dest
WHERE s.route_stddev > 0 AND r.arr_delay > s.route_mean + 3 * s.route_stddev
