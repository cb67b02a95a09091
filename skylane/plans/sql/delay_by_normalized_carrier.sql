-- Carrier summary over prepared flights with case and white-space variants of a code merged.
WITH deduplicated AS (SELECT DISTINCT * FROM flights),
bounded AS (SELECT * FROM deduplicated WHERE day_of_month <= 31 AND day_of_week <= 7),
filled AS (
  SELECT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, dep_delay,
         coalesce(arr_delay, 0) AS arr_delay, flight_date
  FROM bounded
)
SELECT upper(regexp_replace(carrier, '^\s+|\s+$', '', 'g')) AS carrier_code, count(DISTINCT carrier) AS n_variants,
       count(*) AS n_flights, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
       CAST(count_if(arr_delay > 15) AS DOUBLE) / count(*) AS late_rate
FROM filled WHERE carrier IS NOT NULL
GROUP BY 1
