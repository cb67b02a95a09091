-- Per flight date: flights, mean arrival delay, late share and a trailing seven-day mean.
WITH deduplicated AS (SELECT DISTINCT * FROM flights),
bounded AS (SELECT * FROM deduplicated WHERE day_of_month <= 31 AND day_of_week <= 7),
filled AS (
  SELECT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, dep_delay,
         coalesce(arr_delay, 0) AS arr_delay, flight_date
  FROM bounded
),
prepared AS (
  SELECT f.*, a.airport_id, a.city, a.state, a.name
  FROM filled f LEFT JOIN airports a ON f.origin_airport_id = a.airport_id
),
daily AS (
  SELECT flight_date, count(*) AS n_flights, CAST(sum(arr_delay) AS DOUBLE) AS sum_arr, count(arr_delay) AS n_arr,
         count_if(arr_delay > 15) AS n_late
  FROM prepared WHERE flight_date IS NOT NULL GROUP BY flight_date
)
SELECT d.flight_date, d.n_flights, d.sum_arr / d.n_arr AS avg_arr_delay,
       CAST(d.n_late AS DOUBLE) / d.n_flights AS late_rate,
       (SELECT sum(w.sum_arr) / sum(w.n_arr) FROM daily w
        WHERE w.flight_date BETWEEN d.flight_date - INTERVAL 6 DAY AND d.flight_date) AS avg_arr_delay_7d
FROM daily d
