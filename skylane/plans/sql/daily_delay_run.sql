-- Row counts of the seven tables the daily run writes, computed from the prepared flights.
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
SELECT 'prepared_flights' AS table_name, count(*) AS n_rows FROM prepared
UNION ALL SELECT 'delay_by_calendar', count(*) FROM (SELECT DISTINCT day_of_month, day_of_week FROM prepared)
UNION ALL SELECT 'delay_by_weekday', count(*) FROM (SELECT DISTINCT day_of_week FROM prepared WHERE day_of_week IS NOT NULL)
UNION ALL SELECT 'delay_by_city', count(*) FROM (SELECT DISTINCT city FROM prepared WHERE city IS NOT NULL)
UNION ALL SELECT 'delay_by_carrier', count(*) FROM (SELECT DISTINCT carrier FROM prepared WHERE carrier IS NOT NULL)
UNION ALL SELECT 'delay_by_weekday_carrier', count(*) FROM (
  SELECT DISTINCT day_of_week, carrier FROM prepared WHERE day_of_week IS NOT NULL AND carrier IS NOT NULL)
UNION ALL SELECT 'model_metrics', CAST(9 AS BIGINT)
