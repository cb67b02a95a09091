-- Share of prepared flights arriving more than 15 minutes late, per carrier.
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
SELECT carrier, count(*) AS n_flights, CAST(count_if(arr_delay > 15) AS BIGINT) AS n_late,
       CAST(count_if(arr_delay > 15) AS DOUBLE) / count(*) AS late_rate
FROM prepared WHERE carrier IS NOT NULL
GROUP BY carrier
