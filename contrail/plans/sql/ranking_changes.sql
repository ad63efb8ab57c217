-- Airports whose served carrier ranking differs from the fresh batch ranking of flights_* files.
WITH lines AS (
    SELECT string_split(line, ',') AS f
    FROM flight_files
    WHERE starts_with(regexp_extract(path, '[^/]*$'), 'flights_')
), rows AS (
    SELECT CASE WHEN f[5] <> 'false' AND f[5] <> '' THEN f[5] END AS airport,
           CASE WHEN f[3] <> 'false' AND f[3] <> '' THEN f[3] END AS member,
           CASE WHEN regexp_full_match(f[8], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN TRY_CAST(trim(f[8]) AS DOUBLE) END AS dep_delay
    FROM lines
), means AS (
    SELECT airport, member, avg(dep_delay) AS mean FROM rows
    WHERE airport IS NOT NULL AND member IS NOT NULL AND dep_delay IS NOT NULL
    GROUP BY airport, member
), fresh AS (
    SELECT airport, list(member ORDER BY mean, member)[1:10] AS new_rank FROM means GROUP BY airport
)
SELECT coalesce(s.airport, n.airport) AS airport,
       CASE WHEN s.airport IS NULL THEN 'added' WHEN n.airport IS NULL THEN 'removed' ELSE 'changed' END AS change,
       s.carrier_rank AS old_rank, n.new_rank
FROM served_carrier_rank s FULL OUTER JOIN fresh n ON s.airport = n.airport
WHERE NOT coalesce(s.carrier_rank = n.new_rank, false)
