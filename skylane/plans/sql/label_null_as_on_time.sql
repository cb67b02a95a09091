-- Model inputs with a late label where an unknown arrival counts as on time.
SELECT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, dep_delay,
       CASE WHEN arr_delay > 15 THEN 1 ELSE 0 END AS label
FROM flights
