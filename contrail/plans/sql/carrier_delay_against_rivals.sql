-- Per carrier, the mean of each flight's arrival delay minus that of all other carriers' flights on its route.
WITH counted AS (
    SELECT * FROM flights
    WHERE airline IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
), rivals AS (
    SELECT a.airline, a.origin, a.dest, avg(b.arr_delay) AS usual
    FROM (SELECT DISTINCT airline, origin, dest FROM counted) a
    JOIN counted b ON a.origin = b.origin AND a.dest = b.dest AND a.airline <> b.airline
    GROUP BY ALL
)
SELECT airline AS carrier, count(*) AS flights, count(usual) AS contested_flights,
       count(DISTINCT CASE WHEN usual IS NOT NULL THEN {'o': origin, 'd': dest} END) AS contested_routes,
       avg(arr_delay - usual) AS mean_excess_delay
FROM counted LEFT JOIN rivals USING (airline, origin, dest)
GROUP BY airline
