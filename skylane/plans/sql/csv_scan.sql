-- Flights as they come back from a headed CSV round trip: unchanged.
SELECT * FROM flights
