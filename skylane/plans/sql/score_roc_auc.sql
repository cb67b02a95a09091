-- Exact area under the ROC curve of the delay score; ties count one half.
WITH scored AS (
  SELECT carrier, CASE WHEN arr_delay > 15 THEN 1 ELSE 0 END AS label, CAST(dep_delay AS DOUBLE) / 30 AS score,
         CASE WHEN CAST(dep_delay AS DOUBLE) / 30 > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM flights WHERE dep_delay IS NOT NULL
),
c AS (SELECT score, CAST(count_if(label = 1) AS DOUBLE) AS pos, CAST(count_if(label = 0) AS DOUBLE) AS neg FROM scored GROUP BY score),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM c)
SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL ELSE sum(pos * (neg_below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc FROM r
