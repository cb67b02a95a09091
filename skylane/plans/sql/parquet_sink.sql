-- Flights as they come back from a Parquet round trip: unchanged.
SELECT * FROM flights
