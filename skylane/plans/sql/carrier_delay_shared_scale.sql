-- Carrier delay means divided by one maximum shared by both series.
WITH c AS (
  SELECT carrier, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
  FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
), m AS (SELECT greatest(max(avg_dep_delay), max(avg_arr_delay)) AS m FROM c)
SELECT carrier, avg_dep_delay, avg_arr_delay,
       avg_dep_delay / nullif(m, 0) AS dep_scaled, avg_arr_delay / nullif(m, 0) AS arr_scaled
FROM c, m
