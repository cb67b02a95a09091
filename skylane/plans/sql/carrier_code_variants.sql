-- Carrier values sharing a normal form (white space trimmed, upper case) with another value.
WITH raw AS (
  SELECT carrier, count(*) AS n, upper(regexp_replace(carrier, '^\s+|\s+$', '', 'g')) AS canonical
  FROM flights WHERE carrier IS NOT NULL GROUP BY carrier
)
SELECT canonical, carrier AS variant, n
FROM raw
WHERE canonical IN (SELECT canonical FROM raw GROUP BY canonical HAVING count(*) > 1)
