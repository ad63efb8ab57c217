-- Flights per directed route with both endpoints present.
SELECT origin, dest, count(*) AS flights
FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest
