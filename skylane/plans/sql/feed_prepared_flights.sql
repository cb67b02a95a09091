-- The preparation job applied to the typed rows of the latest deliveries.
WITH latest AS (SELECT file_name, max(received_at) AS received_at FROM flight_feed GROUP BY file_name),
lines AS (SELECT f.* FROM flight_feed f JOIN latest USING (file_name, received_at)),
decoded AS (
  SELECT file_name, line_no, received_at, line, txt, flds, header, reason,
         CASE WHEN header IS NULL AND reason IS NULL THEN 'valid' WHEN header IS NULL THEN 'rejected' ELSE 'header' END AS kind
  FROM (
    SELECT *,
           CASE WHEN txt = 'DayofMonth,DayOfWeek,Carrier,OriginAirportID,DestAirportID,DepDelay,ArrDelay,FlightDate' THEN 'header' END AS header,
           CASE WHEN txt = '' THEN 'blank'
                WHEN len(flds) <> 8 THEN 'field_count'
                WHEN NOT ((flds[1] IS NULL OR (regexp_full_match(flds[1], '-?[0-9]+') AND TRY_CAST(flds[1] AS INTEGER) IS NOT NULL))
                      AND (flds[2] IS NULL OR (regexp_full_match(flds[2], '-?[0-9]+') AND TRY_CAST(flds[2] AS INTEGER) IS NOT NULL))
                      AND (flds[4] IS NULL OR (regexp_full_match(flds[4], '-?[0-9]+') AND TRY_CAST(flds[4] AS INTEGER) IS NOT NULL))
                      AND (flds[5] IS NULL OR (regexp_full_match(flds[5], '-?[0-9]+') AND TRY_CAST(flds[5] AS INTEGER) IS NOT NULL))
                      AND (flds[6] IS NULL OR (regexp_full_match(flds[6], '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trunc(TRY_CAST(flds[6] AS DOUBLE)) AS INTEGER) IS NOT NULL))
                      AND (flds[7] IS NULL OR (regexp_full_match(flds[7], '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trunc(TRY_CAST(flds[7] AS DOUBLE)) AS INTEGER) IS NOT NULL)))
                  THEN 'bad_number'
                WHEN flds[8] IS NOT NULL AND NOT (regexp_full_match(flds[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(flds[8], '%Y-%m-%d') IS NOT NULL)
                  THEN 'bad_date'
           END AS reason
    FROM (
      SELECT *, list_transform(string_split(txt, ','),
                  lambda x: CASE WHEN regexp_replace(x, '^"(.*)"$', '\1') IN ('', 'NA') THEN NULL ELSE regexp_replace(x, '^"(.*)"$', '\1') END) AS flds
      FROM (
        SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(t0, '^' || chr(65279), '') ELSE t0 END AS txt
        FROM (SELECT *, regexp_replace(line, chr(13) || '$', '') AS t0 FROM lines)
      )
    )
  )
),
typed AS (
  SELECT CAST(flds[1] AS INTEGER) AS day_of_month, CAST(flds[2] AS INTEGER) AS day_of_week, flds[3] AS carrier,
         CAST(flds[4] AS INTEGER) AS origin_airport_id, CAST(flds[5] AS INTEGER) AS dest_airport_id,
         CAST(trunc(CAST(flds[6] AS DOUBLE)) AS INTEGER) AS dep_delay, CAST(trunc(CAST(flds[7] AS DOUBLE)) AS INTEGER) AS arr_delay,
         CAST(strptime(flds[8], '%Y-%m-%d') AS DATE) AS flight_date, file_name, line_no, received_at
  FROM decoded WHERE kind = 'valid'
),
deduplicated AS (
  SELECT DISTINCT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, dep_delay, arr_delay, flight_date FROM typed
),
bounded AS (SELECT * FROM deduplicated WHERE day_of_month <= 31 AND day_of_week <= 7),
filled AS (
  SELECT day_of_month, day_of_week, carrier, origin_airport_id, dest_airport_id, dep_delay,
         coalesce(arr_delay, 0) AS arr_delay, flight_date
  FROM bounded
)
SELECT f.*, a.airport_id, a.city, a.state, a.name
FROM filled f LEFT JOIN airports a ON f.origin_airport_id = a.airport_id
