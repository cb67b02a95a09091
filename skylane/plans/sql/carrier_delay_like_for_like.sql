-- Each carrier's mean arrival delay and that of the other carriers on the same routes, over prepared flights.
WITH deduplicated AS (SELECT DISTINCT * FROM flights),
flown AS (
  SELECT upper(regexp_replace(carrier, '^\s+|\s+$', '', 'g')) AS carrier, origin_airport_id AS o, dest_airport_id AS d,
         coalesce(arr_delay, 0) AS delay
  FROM deduplicated WHERE day_of_month <= 31 AND day_of_week <= 7 AND carrier IS NOT NULL
),
per_carrier AS (SELECT o, d, carrier, count(*) AS n, sum(delay) AS s FROM flown GROUP BY ALL),
peers AS (
  SELECT a.o, a.d, a.carrier, sum(b.s) / sum(b.n) AS peer
  FROM per_carrier a JOIN per_carrier b ON a.o = b.o AND a.d = b.d AND a.carrier <> b.carrier GROUP BY ALL
)
SELECT f.carrier, count(*) AS n_flights, count(p.peer) AS n_comparable,
       avg(CASE WHEN p.peer IS NOT NULL THEN delay END) AS avg_arr_delay, avg(p.peer) AS peer_avg_arr_delay,
       avg(CASE WHEN p.peer IS NOT NULL THEN delay END) - avg(p.peer) AS excess_delay
FROM flown f LEFT JOIN peers p ON f.o = p.o AND f.d = p.d AND f.carrier = p.carrier
GROUP BY f.carrier
