-- Per carrier: mean delays and mean joined origin airport id of raw flights.
SELECT f.carrier, avg(f.dep_delay) AS avg_dep_delay, avg(f.arr_delay) AS avg_arr_delay, avg(a.airport_id) AS avg_airport_id
FROM flights f LEFT JOIN airports a ON f.origin_airport_id = a.airport_id
WHERE f.carrier IS NOT NULL
GROUP BY f.carrier
