-- Mean arrival delay per observed weekday and carrier pair over raw flights.
SELECT day_of_week, carrier, avg(arr_delay) AS avg_arr_delay
FROM flights WHERE day_of_week IS NOT NULL AND carrier IS NOT NULL
GROUP BY day_of_week, carrier
