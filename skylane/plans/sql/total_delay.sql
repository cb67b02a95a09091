-- Every flight with the sum of its departure and arrival delay.
SELECT *, arr_delay + dep_delay AS total_delay FROM flights
