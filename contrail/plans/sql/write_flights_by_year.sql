-- Every flight row with its departure year.
SELECT *, CAST(year(dep_date) AS INTEGER) AS year FROM flights
