-- Day of month against departure and arrival delay, as counted points.
SELECT 'dep' AS kind, day_of_month, dep_delay AS delay, count(*) AS n
FROM flights WHERE day_of_month IS NOT NULL AND dep_delay IS NOT NULL GROUP BY day_of_month, dep_delay
UNION ALL
SELECT 'arr', day_of_month, arr_delay, count(*)
FROM flights WHERE day_of_month IS NOT NULL AND arr_delay IS NOT NULL GROUP BY day_of_month, arr_delay
