-- Every flight with its origin airport's fields, NULL when the airport is unknown.
SELECT f.*, a.airport_id, a.city, a.state, a.name
FROM flights f LEFT JOIN airports a ON f.origin_airport_id = a.airport_id
