-- Per airport: departures and mean departure delay, arrivals and mean arrival delay.
WITH deps AS (
    SELECT origin AS airport, count(*) AS departures, avg(dep_delay) AS mean_dep_delay
    FROM flights WHERE origin IS NOT NULL GROUP BY origin
), arrs AS (
    SELECT dest AS airport, count(*) AS arrivals, avg(arr_delay) AS mean_arr_delay
    FROM flights WHERE dest IS NOT NULL GROUP BY dest
)
SELECT coalesce(d.airport, a.airport) AS airport, coalesce(departures, 0) AS departures, mean_dep_delay,
       coalesce(arrivals, 0) AS arrivals, mean_arr_delay
FROM deps d FULL OUTER JOIN arrs a ON d.airport = a.airport
