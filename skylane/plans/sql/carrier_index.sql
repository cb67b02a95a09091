-- Carriers numbered by falling row count, ties by carrier in code-point order.
SELECT carrier, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, carrier) - 1 AS DOUBLE) AS carrier_index
FROM flights WHERE carrier IS NOT NULL
GROUP BY carrier
