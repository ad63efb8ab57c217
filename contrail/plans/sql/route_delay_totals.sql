-- Total arrival delay and flights with one, per directed route.
SELECT origin, dest, sum(arr_delay) AS total_arr_delay, count(*) AS flights
FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY origin, dest
