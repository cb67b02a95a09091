-- Departure against arrival delay as counted one-minute cells.
SELECT dep_delay, arr_delay, count(*) AS n
FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY dep_delay, arr_delay
