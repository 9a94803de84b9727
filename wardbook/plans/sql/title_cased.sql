-- Every text that cleaning puts in title case, recased letter by letter.
SELECT raw, coalesce(array_to_string(list_transform(
    range(1, length(raw) + 1),
    lambda i: if(i > 1 AND regexp_matches(raw[i - 1], '[\pL\p{Nd}]'), lower(raw[i]), upper(raw[i]))
), ''), '') AS titled
FROM (
    SELECT unnest([race, insurance_type]) AS raw FROM patients
    UNION
    SELECT unnest([admission_type, discharge_disposition]) FROM admissions
)
