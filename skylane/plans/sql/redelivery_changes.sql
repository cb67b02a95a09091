-- For files delivered more than once: rows changed, removed and added by the latest delivery.
WITH lines AS (SELECT * FROM flight_feed),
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
dl AS (
  SELECT file_name, received_at, row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC) AS rk,
         count(*) OVER (PARTITION BY file_name) AS n_deliveries
  FROM (SELECT DISTINCT file_name, received_at FROM flight_feed)
),
pairs AS (SELECT * FROM dl WHERE n_deliveries >= 2 AND rk <= 2),
l AS (SELECT t.* FROM typed t JOIN pairs p USING (file_name, received_at) WHERE p.rk = 1),
p AS (SELECT t.* FROM typed t JOIN pairs p USING (file_name, received_at) WHERE p.rk = 2),
diff AS (
  SELECT coalesce(l.file_name, p.file_name) AS file_name,
         count_if(l.line_no IS NOT NULL AND p.line_no IS NOT NULL AND (
           l.day_of_month IS DISTINCT FROM p.day_of_month OR l.day_of_week IS DISTINCT FROM p.day_of_week
           OR l.carrier IS DISTINCT FROM p.carrier OR l.origin_airport_id IS DISTINCT FROM p.origin_airport_id
           OR l.dest_airport_id IS DISTINCT FROM p.dest_airport_id OR l.dep_delay IS DISTINCT FROM p.dep_delay
           OR l.arr_delay IS DISTINCT FROM p.arr_delay OR l.flight_date IS DISTINCT FROM p.flight_date)) AS n_changed,
         count_if(l.line_no IS NULL) AS n_removed, count_if(p.line_no IS NULL) AS n_added
  FROM l FULL JOIN p ON l.file_name = p.file_name AND l.line_no = p.line_no
  GROUP BY 1
)
SELECT t.file_name, CAST(t.n_deliveries AS BIGINT) AS n_deliveries, t.prev_received_at, t.last_received_at,
       CAST(coalesce(d.n_changed, 0) AS BIGINT) AS n_changed, CAST(coalesce(d.n_removed, 0) AS BIGINT) AS n_removed,
       CAST(coalesce(d.n_added, 0) AS BIGINT) AS n_added
FROM (
  SELECT file_name, any_value(n_deliveries) AS n_deliveries, max(received_at) FILTER (WHERE rk = 2) AS prev_received_at,
         max(received_at) FILTER (WHERE rk = 1) AS last_received_at
  FROM pairs GROUP BY file_name
) t LEFT JOIN diff d USING (file_name)
