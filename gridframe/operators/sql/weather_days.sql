-- The days of the weather years that the model keeps, and how far each one moves.
SELECT day::DATE AS day, to_days((day BETWEEN '2008-02-29' AND '2008-12-30')::INT) AS shift
FROM range(TIMESTAMP '1995-01-01', TIMESTAMP '2010-01-01', INTERVAL 1 DAY) days(day)
WHERE year(day) IN (1995, 2008, 2009) AND day <> '2008-12-31'
