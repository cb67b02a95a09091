-- ROC points of the delay score, one per distinct score threshold.
WITH scored AS (
  SELECT carrier, CASE WHEN arr_delay > 15 THEN 1 ELSE 0 END AS label, CAST(dep_delay AS DOUBLE) / 30 AS score,
         CASE WHEN CAST(dep_delay AS DOUBLE) / 30 > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM flights WHERE dep_delay IS NOT NULL
),
c AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg, count(*) AS n FROM scored GROUP BY score),
t AS (SELECT sum(pos) AS p, sum(neg) AS q FROM c),
r AS (
  SELECT score, sum(n) OVER w AS n_ge, sum(pos) OVER w AS pos_ge, sum(neg) OVER w AS neg_ge
  FROM c WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT score AS threshold, CAST(n_ge AS BIGINT) AS n_at_or_above,
       CAST(pos_ge AS DOUBLE) / nullif(p, 0) AS tpr, CAST(neg_ge AS DOUBLE) / nullif(q, 0) AS fpr
FROM r, t
