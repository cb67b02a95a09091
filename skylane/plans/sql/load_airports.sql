-- Airport rows with a unique id and a city, state and name that are not blank.
SELECT airport_id, city, state, name
FROM airports
WHERE airport_id IS NOT NULL
  AND airport_id IN (SELECT airport_id FROM airports GROUP BY airport_id HAVING count(*) = 1)
  AND regexp_matches(city, '\S') AND regexp_matches(state, '\S') AND regexp_matches(name, '\S')
