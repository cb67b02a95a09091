-- Confusion matrix of the thresholded departure-delay score against the late label.
WITH scored AS (
  SELECT carrier, CASE WHEN arr_delay > 15 THEN 1 ELSE 0 END AS label, CAST(dep_delay AS DOUBLE) / 30 AS score,
         CASE WHEN CAST(dep_delay AS DOUBLE) / 30 > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM flights WHERE dep_delay IS NOT NULL
)
SELECT label, prediction, count(*) AS n FROM scored GROUP BY label, prediction
