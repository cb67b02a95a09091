-- Departure-delay score rows with the late label and the thresholded prediction.
SELECT CASE WHEN arr_delay > 15 THEN 1 ELSE 0 END AS label, CAST(dep_delay AS DOUBLE) / 30 AS score,
       CASE WHEN CAST(dep_delay AS DOUBLE) / 30 > 0.5 THEN 1 ELSE 0 END AS prediction
FROM flights WHERE dep_delay IS NOT NULL
