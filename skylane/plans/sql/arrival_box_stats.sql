-- Interpolated quartiles, whiskers and outlier count of arrival delay per carrier.
WITH v AS (SELECT carrier, CAST(arr_delay AS DOUBLE) AS x FROM flights WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL),
q AS (
  SELECT carrier, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY carrier
),
w AS (
  SELECT q.carrier, least(min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)), any_value(q1)) AS whisker_lo,
         greatest(max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)), any_value(q3)) AS whisker_hi
  FROM v JOIN q USING (carrier) GROUP BY q.carrier
)
SELECT q.carrier, q.n, q.q1, q.median, q.q3, w.whisker_lo, w.whisker_hi,
       (SELECT count(*) FROM v WHERE v.carrier = q.carrier AND (v.x < w.whisker_lo OR v.x > w.whisker_hi)) AS n_outliers
FROM q JOIN w USING (carrier)
