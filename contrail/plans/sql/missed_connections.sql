-- Pairs of flights that connect by schedule within 30 to 240 minutes, and those where the second had left.
WITH scheduled AS (
    SELECT *,
           floor(((dep_time // 100 * 60 + dep_time % 100 - dep_delay) % 1440 + 1440) % 1440)::INT AS dep,
           floor(((arr_time // 100 * 60 + arr_time % 100 - arr_delay) % 1440 + 1440) % 1440)::INT AS arr
    FROM flights
    WHERE dep_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND dep_time IS NOT NULL
      AND dep_delay IS NOT NULL AND arr_time IS NOT NULL AND arr_delay IS NOT NULL
)
SELECT a.dest AS airport, count(*) AS connections,
       count(*) FILTER (a.arr + a.arr_delay > b.dep + b.dep_delay) AS missed, missed / connections AS missed_share
FROM scheduled a JOIN scheduled b ON a.dep_date = b.dep_date AND a.dest = b.origin
WHERE a.arr >= a.dep AND b.dep - a.arr BETWEEN 30 AND 240
GROUP BY a.dest
