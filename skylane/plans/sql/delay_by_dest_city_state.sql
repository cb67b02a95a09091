-- Flights and mean arrival delay per destination city and state of raw flights.
SELECT a.city, a.state, count(*) AS n_flights, avg(f.arr_delay) AS avg_arr_delay
FROM flights f JOIN airports a ON f.dest_airport_id = a.airport_id
GROUP BY a.city, a.state
