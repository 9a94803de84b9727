SELECT line_id, 'age' AS column_name, batch_date, 'out_of_range' AS problem, age AS value
FROM patient_feed
WHERE age SIMILAR TO ' *[+-]?\d+ *' AND try_cast(age AS INTEGER) NOT BETWEEN 0 AND 120
UNION
SELECT line_id, 'gender', batch_date, 'not_allowed', gender
FROM patient_feed
WHERE gender NOT IN ('', 'M', 'F', 'U')
