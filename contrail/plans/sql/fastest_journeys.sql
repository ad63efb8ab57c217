-- Every chain of scheduled flights within a day, with connections of at least 30 minutes, and the shortest per pair.
WITH RECURSIVE services AS (
    SELECT DISTINCT origin, dest,
           floor(((dep_time // 100 * 60 + dep_time % 100 - dep_delay) % 1440 + 1440) % 1440)::INT AS dep,
           floor(((arr_time // 100 * 60 + arr_time % 100 - arr_delay) % 1440 + 1440) % 1440)::INT AS arr
    FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_time IS NOT NULL AND dep_delay IS NOT NULL
      AND arr_time IS NOT NULL AND arr_delay IS NOT NULL
),
journeys AS (
    SELECT origin, dest, dep, arr, true AS direct FROM services WHERE arr > dep
    UNION
    SELECT j.origin, s.dest, j.dep, s.arr, false
    FROM journeys j JOIN services s ON j.dest = s.origin AND s.dep >= j.arr + 30 AND s.arr > s.dep
)
SELECT origin AS from_airport, dest AS to_airport, min(arr - dep) AS minutes,
       min(arr - dep) FILTER (direct) AS direct_minutes
FROM journeys
WHERE origin <> dest
GROUP BY origin, dest
