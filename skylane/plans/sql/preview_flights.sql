-- The first five flights sorted by every column, NULLs first.
SELECT * FROM flights
ORDER BY day_of_month NULLS FIRST, day_of_week NULLS FIRST, carrier NULLS FIRST, origin_airport_id NULLS FIRST,
         dest_airport_id NULLS FIRST, dep_delay NULLS FIRST, arr_delay NULLS FIRST, flight_date NULLS FIRST
LIMIT 5
