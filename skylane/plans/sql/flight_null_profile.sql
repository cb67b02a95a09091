-- Row count and NULL count of every flights column, in table order.
WITH c AS (
  SELECT count(*) AS n_rows,
         count_if(day_of_month IS NULL) AS n1, count_if(day_of_week IS NULL) AS n2,
         count_if(carrier IS NULL) AS n3, count_if(origin_airport_id IS NULL) AS n4,
         count_if(dest_airport_id IS NULL) AS n5, count_if(dep_delay IS NULL) AS n6,
         count_if(arr_delay IS NULL) AS n7, count_if(flight_date IS NULL) AS n8
  FROM flights
)
SELECT * FROM (
  SELECT 1 AS position, 'day_of_month' AS column_name, n_rows, n1 AS n_nulls FROM c UNION ALL
  SELECT 2, 'day_of_week', n_rows, n2 FROM c UNION ALL
  SELECT 3, 'carrier', n_rows, n3 FROM c UNION ALL
  SELECT 4, 'origin_airport_id', n_rows, n4 FROM c UNION ALL
  SELECT 5, 'dest_airport_id', n_rows, n5 FROM c UNION ALL
  SELECT 6, 'dep_delay', n_rows, n6 FROM c UNION ALL
  SELECT 7, 'arr_delay', n_rows, n7 FROM c UNION ALL
  SELECT 8, 'flight_date', n_rows, n8 FROM c
)
