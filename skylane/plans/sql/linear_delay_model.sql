-- Least-squares intercept and coefficients of the 0/1 late label on the six features:
-- the covariance system is solved by Gauss-Jordan elimination (it is symmetric
-- positive definite, so no pivoting is needed), and the intercept comes from the means.
WITH RECURSIVE idx AS (
  SELECT carrier, CAST(row_number() OVER (ORDER BY count(*) DESC, carrier) - 1 AS DOUBLE) AS carrier_index
  FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
),
r AS (
  SELECT CAST(f.day_of_month AS DOUBLE) AS x1, CAST(f.day_of_week AS DOUBLE) AS x2, i.carrier_index AS x3,
         CAST(f.origin_airport_id AS DOUBLE) AS x4, CAST(f.dest_airport_id AS DOUBLE) AS x5,
         CAST(f.dep_delay AS DOUBLE) AS x6, CASE WHEN f.arr_delay > 15 THEN 1.0 ELSE 0.0 END AS y
  FROM flights f JOIN idx i ON f.carrier = i.carrier
  WHERE f.day_of_month IS NOT NULL AND f.day_of_week IS NOT NULL AND f.origin_airport_id IS NOT NULL
    AND f.dest_airport_id IS NOT NULL AND f.dep_delay IS NOT NULL
),
m AS (
  SELECT [avg(x1), avg(x2), avg(x3), avg(x4), avg(x5), avg(x6)] AS means, avg(y) AS ybar,
         [[covar_pop(x1, x1), covar_pop(x1, x2), covar_pop(x1, x3), covar_pop(x1, x4), covar_pop(x1, x5), covar_pop(x1, x6), covar_pop(x1, y)],
          [covar_pop(x2, x1), covar_pop(x2, x2), covar_pop(x2, x3), covar_pop(x2, x4), covar_pop(x2, x5), covar_pop(x2, x6), covar_pop(x2, y)],
          [covar_pop(x3, x1), covar_pop(x3, x2), covar_pop(x3, x3), covar_pop(x3, x4), covar_pop(x3, x5), covar_pop(x3, x6), covar_pop(x3, y)],
          [covar_pop(x4, x1), covar_pop(x4, x2), covar_pop(x4, x3), covar_pop(x4, x4), covar_pop(x4, x5), covar_pop(x4, x6), covar_pop(x4, y)],
          [covar_pop(x5, x1), covar_pop(x5, x2), covar_pop(x5, x3), covar_pop(x5, x4), covar_pop(x5, x5), covar_pop(x5, x6), covar_pop(x5, y)],
          [covar_pop(x6, x1), covar_pop(x6, x2), covar_pop(x6, x3), covar_pop(x6, x4), covar_pop(x6, x5), covar_pop(x6, x6), covar_pop(x6, y)]] AS a
  FROM r
),
elim(k, a) AS (
  SELECT 0, a FROM m
  UNION ALL
  SELECT k + 1,
         list_transform(range(1, 7), lambda i:
           CASE WHEN i = k + 1 THEN list_transform(a[k + 1], lambda v: v / a[k + 1][k + 1])
                ELSE list_transform(range(1, 8), lambda j: a[i][j] - a[i][k + 1] * a[k + 1][j] / a[k + 1][k + 1]) END)
  FROM elim WHERE k < 6
),
beta AS (SELECT list_transform(a, lambda row: row[7]) AS b FROM elim WHERE k = 6)
SELECT 'intercept' AS term, ybar - list_sum(list_transform(range(1, 7), lambda i: b[i] * means[i])) AS coefficient FROM beta, m
UNION ALL SELECT 'day_of_month', b[1] FROM beta
UNION ALL SELECT 'day_of_week', b[2] FROM beta
UNION ALL SELECT 'carrier_index', b[3] FROM beta
UNION ALL SELECT 'origin_airport_id', b[4] FROM beta
UNION ALL SELECT 'dest_airport_id', b[5] FROM beta
UNION ALL SELECT 'dep_delay', b[6] FROM beta
