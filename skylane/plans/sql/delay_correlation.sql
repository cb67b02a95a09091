-- Pearson correlation of departure and arrival delay over complete pairs.
SELECT count(*) AS n, covar_pop(dep_delay, arr_delay) / nullif(stddev_pop(dep_delay) * stddev_pop(arr_delay), 0) AS pearson_r
FROM flights WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
