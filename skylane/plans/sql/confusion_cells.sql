-- The four confusion cells of the thresholded departure-delay score.
WITH scored AS (
  SELECT CASE WHEN arr_delay > 15 THEN 1 ELSE 0 END AS label,
         CASE WHEN CAST(dep_delay AS DOUBLE) / 30 > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM flights WHERE dep_delay IS NOT NULL
)
SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
FROM scored
