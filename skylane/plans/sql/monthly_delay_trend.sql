-- Monthly flights, mean arrival delay, late share and active carriers over prepared flights.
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
SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       count(*) AS n_flights, avg(arr_delay) AS avg_arr_delay,
       CAST(count_if(arr_delay > 15) AS DOUBLE) / count(*) AS late_rate,
       count(DISTINCT carrier) AS n_carriers
FROM prepared WHERE flight_date IS NOT NULL
GROUP BY 1, 2
