-- Groups of prepared flights that are late more often than every wider group they belong to.
WITH deduplicated AS (SELECT DISTINCT * FROM flights),
flown AS (
  SELECT upper(regexp_replace(carrier, '^\s+|\s+$', '', 'g')) AS carrier, origin_airport_id AS o, dest_airport_id AS d,
         day_of_week AS w, coalesce(arr_delay, 0) > 15 AS late
  FROM deduplicated WHERE day_of_month <= 31 AND day_of_week <= 7 AND carrier IS NOT NULL
),
segments AS (
  SELECT carrier, o, d, w, count(*) AS n, count(*) FILTER (late) AS n_late, count(*) FILTER (late) / count(*) AS rate
  FROM flown GROUP BY CUBE (carrier, o, d, w) HAVING count(*) >= 100
),
compared AS (
  SELECT s.carrier, s.o, s.d, s.w, s.n, s.n_late, s.rate, max(x.rate) AS wider
  FROM segments s JOIN segments x
    ON (x.carrier IS NULL OR x.carrier = s.carrier) AND (x.o IS NULL OR x.o = s.o) AND (x.d IS NULL OR x.d = s.d) AND (x.w IS NULL OR x.w = s.w)
   AND (x.carrier, x.o, x.d, x.w) IS DISTINCT FROM (s.carrier, s.o, s.d, s.w)
  GROUP BY ALL
)
SELECT carrier, o AS origin_airport_id, d AS dest_airport_id, w AS day_of_week, n AS n_flights, n_late, rate AS late_rate,
       wider AS wider_rate, (rate - wider) / sqrt(wider * (1 - wider) / n) AS strength
FROM compared WHERE rate > wider
