-- Every flight with the delay records of its carrier, origin and route over the 28 days before its date.
WITH coded AS (SELECT *, upper(regexp_replace(carrier, '^\s+|\s+$', '', 'g')) AS code FROM flights),
carrier_days AS (
  SELECT code, flight_date, count(arr_delay) AS n, sum(arr_delay) AS s, count(*) FILTER (arr_delay > 15) AS late
  FROM coded WHERE flight_date IS NOT NULL GROUP BY ALL
),
carrier_record AS (
  SELECT a.code, a.flight_date, sum(b.n) AS n, sum(b.s) AS s, sum(b.late) AS late
  FROM carrier_days a JOIN carrier_days b ON a.code = b.code
   AND b.flight_date BETWEEN a.flight_date - 28 AND a.flight_date - 1
  GROUP BY ALL
),
origin_days AS (
  SELECT origin_airport_id, flight_date, count(arr_delay) AS n, sum(arr_delay) AS s, count(*) FILTER (arr_delay > 15) AS late
  FROM coded WHERE flight_date IS NOT NULL GROUP BY ALL
),
origin_record AS (
  SELECT a.origin_airport_id, a.flight_date, sum(b.n) AS n, sum(b.s) AS s, sum(b.late) AS late
  FROM origin_days a JOIN origin_days b ON a.origin_airport_id = b.origin_airport_id
   AND b.flight_date BETWEEN a.flight_date - 28 AND a.flight_date - 1
  GROUP BY ALL
),
route_days AS (
  SELECT origin_airport_id, dest_airport_id, flight_date, count(arr_delay) AS n, sum(arr_delay) AS s, count(*) FILTER (arr_delay > 15) AS late
  FROM coded WHERE flight_date IS NOT NULL GROUP BY ALL
),
route_record AS (
  SELECT a.origin_airport_id, a.dest_airport_id, a.flight_date, sum(b.n) AS n, sum(b.s) AS s, sum(b.late) AS late
  FROM route_days a JOIN route_days b ON a.origin_airport_id = b.origin_airport_id AND a.dest_airport_id = b.dest_airport_id
   AND b.flight_date BETWEEN a.flight_date - 28 AND a.flight_date - 1
  GROUP BY ALL
)
SELECT f.day_of_month, f.day_of_week, f.carrier, f.origin_airport_id, f.dest_airport_id, f.dep_delay, f.arr_delay, f.flight_date,
       CASE WHEN f.arr_delay > 15 THEN 1 ELSE 0 END AS label,
       CAST(coalesce(c.n, 0) AS BIGINT) AS carrier_n, c.s / nullif(c.n, 0) AS carrier_avg_arr_delay, c.late / nullif(c.n, 0) AS carrier_late_rate,
       CAST(coalesce(o.n, 0) AS BIGINT) AS origin_n, o.s / nullif(o.n, 0) AS origin_avg_arr_delay, o.late / nullif(o.n, 0) AS origin_late_rate,
       CAST(coalesce(r.n, 0) AS BIGINT) AS route_n, r.s / nullif(r.n, 0) AS route_avg_arr_delay, r.late / nullif(r.n, 0) AS route_late_rate
FROM coded f
LEFT JOIN carrier_record c ON f.code = c.code AND f.flight_date = c.flight_date
LEFT JOIN origin_record o ON f.origin_airport_id = o.origin_airport_id AND f.flight_date = o.flight_date
LEFT JOIN route_record r ON f.origin_airport_id = r.origin_airport_id AND f.dest_airport_id = r.dest_airport_id AND f.flight_date = r.flight_date
