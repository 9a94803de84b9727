SELECT
    admission_id, admit_date, discharge_date,
    COLUMNS('^admit_(year|month|quarter)'),
    admission_type,
    COLUMNS('^(primary|los)_'),
    COLUMNS('readmitted|disposition|charges|icu|long_stay'),
    person.* EXCLUDE (zip_code, state, loaded_at),
    person.state AS patient_state,
    place.* EXCLUDE (state, city, loaded_at),
    place.state AS hospital_state
FROM clean_admissions stay
LEFT JOIN clean_patients person ON person.patient_id = stay.patient_id
LEFT JOIN clean_hospitals place ON place.hospital_id = stay.hospital_id
