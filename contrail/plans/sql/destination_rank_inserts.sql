-- One CQL INSERT per destination dump line with an airport (keyspace ontime).
SELECT path, line_no,
       'INSERT INTO ontime.destination_rank_by_airport (airport, destination_rank) VALUES (''' ||
       regexp_extract(line, '([A-Z]{3}),', 1) || ''', [' ||
       array_to_string(list_transform(
           regexp_extract_all(regexp_extract(line, '^.*?[A-Z]{3},(.*)$', 1), '[A-Z0-9]{3}'),
           lambda c: '''' || c || ''''), ',') || ']);' AS statement
FROM rank_dumps
WHERE kind = 'destination' AND regexp_matches(line, '[A-Z]{3},')
