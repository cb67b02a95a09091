-- Each daily run's figures per flight date, where they are new or differ from the run before.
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
delivered AS (SELECT file_name, received_at, CAST(received_at AS DATE) + 1 AS first_run FROM flight_feed GROUP BY ALL),
days AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT min(first_run) FROM delivered) AS TIMESTAMP),
                                     CAST((SELECT max(first_run) FROM delivered) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS run_date
),
known AS (
  SELECT run_date, file_name, max(received_at) AS received_at
  FROM days JOIN delivered ON first_run <= run_date GROUP BY ALL
),
sums AS (
  SELECT file_name, received_at, flight_date, count(*) AS n, count(*) FILTER (arr_delay > 15) AS late,
         count(arr_delay) AS known, sum(arr_delay) AS delay
  FROM typed WHERE flight_date IS NOT NULL GROUP BY ALL
),
reported AS (
  SELECT run_date, flight_date, sum(n) AS n, sum(late) AS late, sum(delay) / nullif(sum(known), 0) AS mean
  FROM known JOIN sums USING (file_name, received_at) GROUP BY ALL
),
firsts AS (SELECT flight_date, min(run_date) AS first_run FROM reported GROUP BY ALL),
full_reports AS (
  SELECT f.flight_date, d.run_date, coalesce(n, 0) AS n, coalesce(late, 0) AS late, mean
  FROM firsts f JOIN days d ON d.run_date >= f.first_run
  LEFT JOIN reported r ON r.flight_date = f.flight_date AND r.run_date = d.run_date
),
compared AS (
  SELECT *, lag(n) OVER w AS n0, lag(late) OVER w AS late0, lag(mean) OVER w AS mean0
  FROM full_reports WINDOW w AS (PARTITION BY flight_date ORDER BY run_date)
)
SELECT flight_date, run_date, CAST(n AS BIGINT) AS n_flights, CAST(late AS BIGINT) AS n_late, mean AS avg_arr_delay
FROM compared WHERE n0 IS NULL OR n <> n0 OR late <> late0 OR mean IS DISTINCT FROM mean0
