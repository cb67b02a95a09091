-- Distinct carrier values as stored, NULL included.
SELECT DISTINCT carrier FROM flights
