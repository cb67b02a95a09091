-- Airport ids used by flights that the airport table lacks, with use counts.
WITH uses AS (
  SELECT origin_airport_id AS airport_id, 1 AS o, 0 AS d FROM flights
  UNION ALL
  SELECT dest_airport_id, 0, 1 FROM flights
)
SELECT airport_id, CAST(sum(o) AS BIGINT) AS n_as_origin, CAST(sum(d) AS BIGINT) AS n_as_dest
FROM uses
WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL)
GROUP BY airport_id
