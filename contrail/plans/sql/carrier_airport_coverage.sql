-- Per airline: flights and exact distinct origins, destinations and routes.
SELECT airline AS carrier, count(*) AS flights, count(DISTINCT origin) AS origins,
       count(DISTINCT dest) AS dests,
       count(DISTINCT CASE WHEN origin IS NOT NULL AND dest IS NOT NULL THEN origin || chr(0) || dest END) AS routes
FROM flights
WHERE airline IS NOT NULL
GROUP BY airline
