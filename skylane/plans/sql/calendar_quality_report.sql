-- Rows with missing, out-of-range or inconsistent calendar fields, per issue.
WITH c AS (
  SELECT count_if(day_of_month IS NULL) AS a,
         count_if(day_of_month IS NOT NULL AND NOT day_of_month BETWEEN 1 AND 31) AS b,
         count_if(day_of_week IS NULL) AS c,
         count_if(day_of_week IS NOT NULL AND NOT day_of_week BETWEEN 1 AND 7) AS d,
         count_if(flight_date IS NULL) AS e,
         count_if(flight_date IS NOT NULL AND day_of_month BETWEEN 1 AND 31 AND day_of_week BETWEEN 1 AND 7
                  AND (day_of_month <> day(flight_date) OR day_of_week <> dayofweek(flight_date) + 1)) AS f
  FROM flights
)
SELECT 'day_of_month_null' AS issue, CAST(a AS BIGINT) AS n FROM c UNION ALL
SELECT 'day_of_month_out_of_range', CAST(b AS BIGINT) FROM c UNION ALL
SELECT 'day_of_week_null', CAST(c AS BIGINT) FROM c UNION ALL
SELECT 'day_of_week_out_of_range', CAST(d AS BIGINT) FROM c UNION ALL
SELECT 'flight_date_null', CAST(e AS BIGINT) FROM c UNION ALL
SELECT 'calendar_mismatch', CAST(f AS BIGINT) FROM c
