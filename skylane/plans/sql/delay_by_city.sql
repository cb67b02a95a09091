-- Mean arrival delay per origin city name of raw flights.
SELECT a.city, avg(f.arr_delay) AS avg_arr_delay
FROM flights f JOIN airports a ON f.origin_airport_id = a.airport_id
WHERE a.city IS NOT NULL
GROUP BY a.city
