-- Per origin, every airline with its mean departure delay, ordered by airline code.
WITH means AS (
    SELECT origin, airline, avg(dep_delay) AS mean_dep_delay
    FROM flights
    WHERE origin IS NOT NULL AND airline IS NOT NULL AND dep_delay IS NOT NULL
    GROUP BY origin, airline
)
SELECT origin AS airport,
       list({'carrier': airline, 'mean_dep_delay': mean_dep_delay} ORDER BY airline) AS carriers
FROM means
GROUP BY origin
