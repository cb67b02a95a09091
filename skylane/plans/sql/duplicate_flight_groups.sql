-- Whole flight rows occurring more than once, with their number of copies.
SELECT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, dep_delay, arr_delay, flight_date,
       count(*) AS n_copies
FROM flights
GROUP BY ALL
HAVING count(*) > 1
