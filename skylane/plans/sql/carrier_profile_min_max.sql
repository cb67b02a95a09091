-- Each carrier profile column rescaled to 0..1 across carriers.
WITH p AS (
  SELECT f.carrier, avg(f.dep_delay) AS d, avg(f.arr_delay) AS a, avg(ap.airport_id) AS i
  FROM flights f LEFT JOIN airports ap ON f.origin_airport_id = ap.airport_id
  WHERE f.carrier IS NOT NULL GROUP BY f.carrier
), r AS (SELECT min(d) AS d0, max(d) AS d1, min(a) AS a0, max(a) AS a1, min(i) AS i0, max(i) AS i1 FROM p)
SELECT carrier, (d - d0) / nullif(d1 - d0, 0) AS dep_scaled, (a - a0) / nullif(a1 - a0, 0) AS arr_scaled,
       (i - i0) / nullif(i1 - i0, 0) AS airport_id_scaled
FROM p, r
