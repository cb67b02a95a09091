-- Flights that did not leave early.
SELECT * FROM flights WHERE dep_delay >= 0
