-- Share of the variance of arrival delay between the groups of each of six factors.
WITH complete AS (
  SELECT * FROM flights
  WHERE day_of_month IS NOT NULL AND day_of_week IS NOT NULL AND carrier IS NOT NULL AND origin_airport_id IS NOT NULL
    AND dest_airport_id IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
),
long AS (
  SELECT 'day_of_month' AS factor, CAST(day_of_month AS VARCHAR) AS v, arr_delay AS y FROM complete
  UNION ALL SELECT 'day_of_week', CAST(day_of_week AS VARCHAR), arr_delay FROM complete
  UNION ALL SELECT 'carrier', carrier, arr_delay FROM complete
  UNION ALL SELECT 'origin_airport_id', CAST(origin_airport_id AS VARCHAR), arr_delay FROM complete
  UNION ALL SELECT 'dest_airport_id', CAST(dest_airport_id AS VARCHAR), arr_delay FROM complete
  UNION ALL SELECT 'dep_delay', CAST(dep_delay AS VARCHAR), arr_delay FROM complete
),
grouped AS (SELECT factor, v, count(*) AS n, avg(y) AS m FROM long GROUP BY factor, v),
whole AS (SELECT count(*) AS n, avg(arr_delay) AS m, sum((arr_delay - (SELECT avg(arr_delay) FROM complete)) ** 2) AS ss FROM complete),
shares AS (
  SELECT factor, count(*) AS n_groups, any_value(whole.n) AS n, sum(grouped.n * (grouped.m - whole.m) ** 2) / any_value(whole.ss) AS explained
  FROM grouped CROSS JOIN whole GROUP BY factor
)
SELECT factor, n_groups, explained, 1 - (1 - explained) * (n - 1) / (n - n_groups) AS adjusted FROM shares
