-- Per delivery: lines, header, valid and rejected lines, superseded flag, file date and arrival lag.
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
latest AS (SELECT file_name, max(received_at) AS last_at FROM flight_feed GROUP BY file_name),
per AS (
  SELECT file_name, received_at, count(*) AS n_lines,
         coalesce(bool_or(line_no = 1 AND txt = 'DayofMonth,DayOfWeek,Carrier,OriginAirportID,DestAirportID,DepDelay,ArrDelay,FlightDate'), false) AS has_header,
         CAST(count_if(kind = 'valid') AS BIGINT) AS n_valid, CAST(count_if(kind = 'rejected') AS BIGINT) AS n_rejected
  FROM decoded GROUP BY file_name, received_at
)
SELECT p.file_name, p.received_at, p.n_lines, p.has_header, p.n_valid, p.n_rejected, p.received_at < l.last_at AS superseded,
       CAST(strptime(regexp_extract(p.file_name, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS file_date,
       CAST(floor((epoch_us(p.received_at) - epoch_us(CAST(CAST(strptime(regexp_extract(p.file_name, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC')) / 3600000000) AS BIGINT) AS lag_hours
FROM per p JOIN latest l USING (file_name)
