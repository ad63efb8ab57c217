-- Flights per 15-minute arrival-delay bucket.
SELECT CAST(15 * floor(arr_delay / 15) AS DOUBLE) AS bucket_start, count(*) AS flights
FROM flights
WHERE arr_delay IS NOT NULL
GROUP BY 1
