-- Per flight date (field 1 of the message), messages, messages published over a day later
-- (UTC date), and the largest lag in days.
WITH rows AS (
    SELECT CASE WHEN regexp_full_match(string_split(decode(value), ',')[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(string_split(decode(value), ',')[2] AS DATE) END AS dep_date,
           CAST(timezone('UTC', "timestamp") AS DATE) AS pub_date
    FROM flight_events
)
SELECT dep_date, count(*) AS messages,
       count(*) FILTER (WHERE date_diff('day', dep_date, pub_date) > 1) AS late,
       CAST(max(date_diff('day', dep_date, pub_date)) AS INTEGER) AS max_lag_days
FROM rows
WHERE dep_date IS NOT NULL
GROUP BY dep_date
