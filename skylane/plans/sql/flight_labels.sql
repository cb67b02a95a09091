-- Model inputs of every raw flight with a late label that stays NULL for unknown arrival.
SELECT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, dep_delay,
       CAST(arr_delay > 15 AS INTEGER) AS label
FROM flights
