-- Number of flight rows, repeats included.
SELECT count(*) AS n_rows FROM flights
