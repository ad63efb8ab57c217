-- Both ranking tables after a merge with the rankings of the raw exports.
WITH raw AS (
    SELECT nullif(replace(unique_carrier, '"', ''), '') AS carrier, nullif(replace(origin, '"', ''), '') AS origin,
           nullif(replace(dest, '"', ''), '') AS dest, replace(dep_delay, '"', '') AS dep_delay
    FROM ontime_export
    WHERE src_row <> 1
), delays AS (
    SELECT carrier, origin, dest,
           CASE WHEN regexp_full_match(dep_delay, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(dep_delay) AS DOUBLE) + 0 END AS dep_delay
    FROM raw
), carrier_means AS (
    SELECT origin AS airport, carrier AS code, avg(dep_delay) AS mean FROM delays
    WHERE origin IS NOT NULL AND carrier IS NOT NULL AND dep_delay IS NOT NULL
    GROUP BY ALL
), carrier_ranks AS (
    SELECT airport, list(code ORDER BY mean, code)[1:10] AS fresh FROM carrier_means GROUP BY airport
), carrier_served AS (
    SELECT airport, coalesce(fresh, carrier_rank) AS carrier_rank
    FROM carrier_ranks FULL JOIN served_carrier_rank USING (airport)
), destination_means AS (
    SELECT origin AS airport, dest AS code, avg(dep_delay) AS mean FROM delays
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND dep_delay IS NOT NULL
    GROUP BY ALL
), destination_ranks AS (
    SELECT airport, list(code ORDER BY mean, code)[1:10] AS fresh FROM destination_means GROUP BY airport
), destination_served AS (
    SELECT airport, coalesce(fresh, destination_rank) AS destination_rank
    FROM destination_ranks FULL JOIN served_destination_rank USING (airport)
)
SELECT airport, carrier_rank, destination_rank
FROM carrier_served FULL JOIN destination_served USING (airport)
