-- Confusion cells and ratios of the thresholded delay score per carrier.
WITH scored AS (
  SELECT carrier, CASE WHEN arr_delay > 15 THEN 1 ELSE 0 END AS label, CAST(dep_delay AS DOUBLE) / 30 AS score,
         CASE WHEN CAST(dep_delay AS DOUBLE) / 30 > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM flights WHERE dep_delay IS NOT NULL
),
c AS (
  SELECT carrier, CAST(count_if(label = 1 AND prediction = 1) AS BIGINT) AS tp, CAST(count_if(label = 0 AND prediction = 1) AS BIGINT) AS fp,
         CAST(count_if(label = 1 AND prediction = 0) AS BIGINT) AS fn, CAST(count_if(label = 0 AND prediction = 0) AS BIGINT) AS tn
  FROM scored WHERE carrier IS NOT NULL GROUP BY carrier
)
SELECT carrier, tp, fp, fn, tn, CAST(tp + tn AS DOUBLE) / nullif(tp + fp + fn + tn, 0) AS accuracy,
       CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision, CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall
FROM c
