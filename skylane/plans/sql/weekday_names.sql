-- Every flight with its weekday's name, Sunday first; NULL outside 1..7.
SELECT *, CASE day_of_week WHEN 1 THEN 'Dimanche' WHEN 2 THEN 'Lundi' WHEN 3 THEN 'Mardi' WHEN 4 THEN 'Mercredi'
                           WHEN 5 THEN 'Jeudi' WHEN 6 THEN 'Vendredi' WHEN 7 THEN 'Samedi' END AS day_name
FROM flights
