-- The six model inputs of every flight, in order.
SELECT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, dep_delay FROM flights
