-- Model input rows: six unscaled features and the late label, unknown arrival on time.
WITH idx AS (
  SELECT carrier, CAST(row_number() OVER (ORDER BY count(*) DESC, carrier) - 1 AS DOUBLE) AS carrier_index
  FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
)
SELECT f.day_of_month, f.day_of_week, i.carrier_index, f.origin_airport_id, f.dest_airport_id, f.dep_delay,
       CASE WHEN f.arr_delay > 15 THEN 1 ELSE 0 END AS label,
       [CAST(f.day_of_month AS DOUBLE), CAST(f.day_of_week AS DOUBLE), i.carrier_index,
        CAST(f.origin_airport_id AS DOUBLE), CAST(f.dest_airport_id AS DOUBLE), CAST(f.dep_delay AS DOUBLE)] AS features
FROM flights f JOIN idx i ON f.carrier = i.carrier
WHERE f.day_of_month IS NOT NULL AND f.day_of_week IS NOT NULL AND f.origin_airport_id IS NOT NULL
  AND f.dest_airport_id IS NOT NULL AND f.dep_delay IS NOT NULL
