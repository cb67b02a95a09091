-- Mean departure delay per weekday value over raw flights, with the weekday's name.
SELECT day_of_week,
       CASE day_of_week WHEN 1 THEN 'Dimanche' WHEN 2 THEN 'Lundi' WHEN 3 THEN 'Mardi' WHEN 4 THEN 'Mercredi'
                        WHEN 5 THEN 'Jeudi' WHEN 6 THEN 'Vendredi' WHEN 7 THEN 'Samedi' END AS day_name,
       avg(dep_delay) AS avg_dep_delay
FROM flights WHERE day_of_week IS NOT NULL
GROUP BY day_of_week
