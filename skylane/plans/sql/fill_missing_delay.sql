-- Flights with a missing arrival delay set to 0.
SELECT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, dep_delay,
       coalesce(arr_delay, 0) AS arr_delay, flight_date
FROM flights
