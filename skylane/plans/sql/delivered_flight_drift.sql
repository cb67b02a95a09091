-- Per flight column: how delivered values differ from those of the flight table.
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
listed AS (
SELECT 'old' AS side, 0 AS pos, 'day_of_month' AS feature, CAST(day_of_month AS VARCHAR) AS v FROM flights
  UNION ALL SELECT 'old' AS side, 1 AS pos, 'day_of_week' AS feature, CAST(day_of_week AS VARCHAR) AS v FROM flights
  UNION ALL SELECT 'old' AS side, 2 AS pos, 'carrier' AS feature, CAST(carrier AS VARCHAR) AS v FROM flights
  UNION ALL SELECT 'old' AS side, 3 AS pos, 'origin_airport_id' AS feature, CAST(origin_airport_id AS VARCHAR) AS v FROM flights
  UNION ALL SELECT 'old' AS side, 4 AS pos, 'dest_airport_id' AS feature, CAST(dest_airport_id AS VARCHAR) AS v FROM flights
  UNION ALL SELECT 'old' AS side, 5 AS pos, 'dep_delay' AS feature, CAST(dep_delay AS VARCHAR) AS v FROM flights
  UNION ALL SELECT 'old' AS side, 6 AS pos, 'arr_delay' AS feature, CAST(arr_delay AS VARCHAR) AS v FROM flights
  UNION ALL SELECT 'new' AS side, 0 AS pos, 'day_of_month' AS feature, CAST(day_of_month AS VARCHAR) AS v FROM typed
  UNION ALL SELECT 'new' AS side, 1 AS pos, 'day_of_week' AS feature, CAST(day_of_week AS VARCHAR) AS v FROM typed
  UNION ALL SELECT 'new' AS side, 2 AS pos, 'carrier' AS feature, CAST(carrier AS VARCHAR) AS v FROM typed
  UNION ALL SELECT 'new' AS side, 3 AS pos, 'origin_airport_id' AS feature, CAST(origin_airport_id AS VARCHAR) AS v FROM typed
  UNION ALL SELECT 'new' AS side, 4 AS pos, 'dest_airport_id' AS feature, CAST(dest_airport_id AS VARCHAR) AS v FROM typed
  UNION ALL SELECT 'new' AS side, 5 AS pos, 'dep_delay' AS feature, CAST(dep_delay AS VARCHAR) AS v FROM typed
  UNION ALL SELECT 'new' AS side, 6 AS pos, 'arr_delay' AS feature, CAST(arr_delay AS VARCHAR) AS v FROM typed
),
sizes AS (
  SELECT feature, pos, count(*) FILTER (side = 'old') AS o_all, count(*) FILTER (side = 'new') AS n_all,
         count(v) FILTER (side = 'old') AS o, count(v) FILTER (side = 'new') AS n
  FROM listed GROUP BY ALL
),
counted AS (
  SELECT feature, v, count(*) FILTER (side = 'old') AS o_v, count(*) FILTER (side = 'new') AS n_v
  FROM listed WHERE v IS NOT NULL GROUP BY ALL
),
shares AS (SELECT feature, pos, v, o_v, n_v, o_v / o AS po, n_v / n AS pn, n FROM counted JOIN sizes USING (feature)),
running AS (
  SELECT *, sum(po) OVER w AS co, sum(pn) OVER w AS cn FROM shares
  WINDOW w AS (PARTITION BY feature ORDER BY TRY_CAST(v AS INTEGER))
),
apart AS (
  SELECT feature, sum(n_v) FILTER (o_v = 0) AS unseen,
         CASE WHEN pos < 5 THEN sum(abs(po - pn)) / 2 ELSE max(abs(co - cn)) END AS shift
  FROM running GROUP BY feature, pos
)
SELECT feature, 1 - o / o_all AS flights_null_share, 1 - n / n_all AS delivered_null_share,
       coalesce(unseen, 0) / n AS unseen_share, shift
FROM sizes LEFT JOIN apart USING (feature)
