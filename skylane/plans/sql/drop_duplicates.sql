-- One copy of each whole flight row; NULL equals NULL.
SELECT DISTINCT * FROM flights
