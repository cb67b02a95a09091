-- Each origin airport's share of all late arrivals among prepared flights, and its late rate.
WITH deduplicated AS (SELECT DISTINCT * FROM flights),
bounded AS (SELECT * FROM deduplicated WHERE day_of_month <= 31 AND day_of_week <= 7),
filled AS (
  SELECT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, dep_delay,
         coalesce(arr_delay, 0) AS arr_delay, flight_date
  FROM bounded
),
prepared AS (
  SELECT f.*, a.name FROM filled f LEFT JOIN airports a ON f.origin_airport_id = a.airport_id
),
per AS (
  SELECT origin_airport_id, any_value(name) AS name, count(*) AS n_flights, CAST(count_if(arr_delay > 15) AS BIGINT) AS n_late
  FROM prepared GROUP BY origin_airport_id
)
SELECT origin_airport_id, name, n_flights, n_late,
       CAST(n_late AS DOUBLE) / nullif((SELECT sum(n_late) FROM per), 0) AS share_of_late,
       CAST(n_late AS DOUBLE) / n_flights AS late_rate
FROM per
