-- Flights, mean delays and late share per origin airport of prepared flights.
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
)
SELECT origin_airport_id, any_value(name) AS name, any_value(city) AS city, any_value(state) AS state,
       count(*) AS n_flights, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
       CAST(count_if(arr_delay > 15) AS DOUBLE) / count(*) AS late_rate
FROM prepared
GROUP BY origin_airport_id
