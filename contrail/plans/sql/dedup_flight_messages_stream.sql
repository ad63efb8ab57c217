-- Each message once by (topic, partition, offset); copies share their content.
SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS value FROM flight_events
