-- Flights with day_of_month <= 31 and day_of_week <= 7; NULL in either drops the row.
SELECT * FROM flights WHERE day_of_month <= 31 AND day_of_week <= 7
