-- Per carrier named by the files: deliveries, superseded deliveries and whole hours of lag after the file date.
WITH d AS (SELECT DISTINCT file_name, received_at FROM flight_feed),
latest AS (SELECT file_name, max(received_at) AS last_at FROM d GROUP BY file_name),
r AS (
  SELECT upper(split_part(d.file_name, '_', 1)) AS file_carrier, d.received_at < l.last_at AS superseded,
         CAST(floor((epoch_us(d.received_at)
           - epoch_us(CAST(CAST(strptime(regexp_extract(d.file_name, '_([0-9]{8})_', 1), '%Y%m%d') AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'))
           / 3600000000) AS BIGINT) AS lag_hours
  FROM d JOIN latest l USING (file_name)
)
SELECT file_carrier, count(*) AS n_deliveries, count(*) FILTER (WHERE superseded) AS n_superseded,
       quantile_cont(lag_hours, 0.5) AS median_lag_hours, quantile_cont(lag_hours, 0.9) AS p90_lag_hours,
       max(lag_hours) AS max_lag_hours
FROM r GROUP BY file_carrier
