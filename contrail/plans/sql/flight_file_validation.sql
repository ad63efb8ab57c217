-- Per file: lines, accepted, rejected and complete lines, and whether it is a flights_* file.
WITH lines AS (
    SELECT path, string_split(line, ',') AS f FROM flight_files
), marked AS (
    SELECT path, f, coalesce(len(f) = 10
        AND (f[1] = 'false' OR (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL))
        AND (f[2] = 'false' OR (regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[2] AS DATE) IS NOT NULL))
        AND (f[3] = 'false' OR (f[3] <> ''))
        AND (f[4] = 'false' OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
        AND (f[5] = 'false' OR (f[5] <> ''))
        AND (f[6] = 'false' OR (f[6] <> ''))
        AND (f[7] = 'false' OR (regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL))
        AND (f[8] = 'false' OR (regexp_full_match(f[8], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')))
        AND (f[9] = 'false' OR (regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL))
        AND (f[10] = 'false' OR (regexp_full_match(f[10], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))), false) AS accepted
    FROM lines
)
SELECT path, count(*) AS lines, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) - count(*) FILTER (WHERE accepted) AS rejected,
       count(*) FILTER (WHERE accepted AND NOT list_contains(f, 'false')) AS complete,
       starts_with(regexp_extract(path, '[^/]*$'), 'flights_') AS named_flights
FROM marked
GROUP BY path
