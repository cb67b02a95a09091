-- Month, day of month and weekday (1 = Sunday) derived from each flight's date.
SELECT *, CAST(month(flight_date) AS INTEGER) AS month, CAST(day(flight_date) AS INTEGER) AS date_day_of_month,
       CAST(dayofweek(flight_date) + 1 AS INTEGER) AS date_day_of_week
FROM flights
