-- Twenty equal-width bins of departure delay from its minimum to its maximum.
WITH v AS (SELECT CAST(dep_delay AS DOUBLE) AS x FROM flights WHERE dep_delay IS NOT NULL),
r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b
  FROM v HAVING count(*) > 0
),
c AS (
  SELECT CAST(least(floor((x - a) * 20 / (b - a)), 19) AS INTEGER) AS bin, count(*) AS n
  FROM v, r GROUP BY 1
)
SELECT CAST(k.bin AS INTEGER) AS bin, a + k.bin * (b - a) / 20 AS lo, a + (k.bin + 1) * (b - a) / 20 AS hi,
       coalesce(c.n, 0) AS n
FROM (SELECT range AS bin FROM range(20)) k CROSS JOIN r LEFT JOIN c ON c.bin = k.bin
