-- The carrier ranking serving table after loading, per airport, the codes of its latest
-- dump line (by dumped_at, path, line_no); other airports keep their rows.
WITH used AS (
    SELECT path, line_no, dumped_at,
           regexp_extract(line, '([A-Z]{3}),', 1) AS airport,
           regexp_extract_all(regexp_extract(line, '^.*?[A-Z]{3},(.*)$', 1), '[A-Z0-9]{2}') AS codes
    FROM rank_dumps
    WHERE kind = 'carrier' AND regexp_matches(line, '[A-Z]{3},')
), latest AS (
    SELECT airport, codes AS carrier_rank, dumped_at AS updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY airport ORDER BY dumped_at DESC, path DESC, line_no DESC) AS r
          FROM used)
    WHERE r = 1
)
SELECT * FROM latest
UNION ALL
SELECT s.airport, s.carrier_rank, s.updated_at FROM served_carrier_rank s
WHERE s.airport NOT IN (SELECT airport FROM latest)
