-- Mean departure and arrival delay per carrier value over raw flights.
SELECT carrier, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM flights WHERE carrier IS NOT NULL
GROUP BY carrier
