-- Both scaled carrier series in long form: five metrics per carrier.
WITH c AS (
  SELECT carrier, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
  FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
), m AS (SELECT greatest(max(avg_dep_delay), max(avg_arr_delay)) AS m FROM c),
p AS (
  SELECT f.carrier, avg(f.dep_delay) AS d, avg(f.arr_delay) AS a, avg(ap.airport_id) AS i
  FROM flights f LEFT JOIN airports ap ON f.origin_airport_id = ap.airport_id
  WHERE f.carrier IS NOT NULL GROUP BY f.carrier
), r AS (SELECT min(d) AS d0, max(d) AS d1, min(a) AS a0, max(a) AS a1, min(i) AS i0, max(i) AS i1 FROM p),
w AS (
  SELECT c.carrier, c.avg_dep_delay / nullif(m, 0) AS dep_shared, c.avg_arr_delay / nullif(m, 0) AS arr_shared,
         (d - d0) / nullif(d1 - d0, 0) AS dep_minmax, (a - a0) / nullif(a1 - a0, 0) AS arr_minmax,
         (i - i0) / nullif(i1 - i0, 0) AS airport_id_minmax
  FROM c, m, p, r WHERE c.carrier = p.carrier
)
SELECT carrier, 'dep_shared' AS metric, dep_shared AS value FROM w UNION ALL
SELECT carrier, 'arr_shared', arr_shared FROM w UNION ALL
SELECT carrier, 'dep_minmax', dep_minmax FROM w UNION ALL
SELECT carrier, 'arr_minmax', arr_minmax FROM w UNION ALL
SELECT carrier, 'airport_id_minmax', airport_id_minmax FROM w
