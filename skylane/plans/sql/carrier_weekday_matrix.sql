-- Mean arrival delay per carrier for each weekday 1..7, side by side.
SELECT carrier,
       avg(arr_delay) FILTER (WHERE day_of_week = 1) AS d1, avg(arr_delay) FILTER (WHERE day_of_week = 2) AS d2,
       avg(arr_delay) FILTER (WHERE day_of_week = 3) AS d3, avg(arr_delay) FILTER (WHERE day_of_week = 4) AS d4,
       avg(arr_delay) FILTER (WHERE day_of_week = 5) AS d5, avg(arr_delay) FILTER (WHERE day_of_week = 6) AS d6,
       avg(arr_delay) FILTER (WHERE day_of_week = 7) AS d7
FROM flights WHERE carrier IS NOT NULL AND day_of_week BETWEEN 1 AND 7
GROUP BY carrier
