SELECT
    * EXCLUDE (loaded_at) REPLACE (
        trim(hospital_name, ' ') AS hospital_name,
        upper(trim(state, ' ')) AS state,
        trim(city, ' ') AS city
    ),
    ['Small', 'Medium', 'Large', 'Extra-Large'][
        4 - len([edge FOR edge IN [100, 300, 600] IF bed_count < edge])
    ] AS hospital_size,
    loaded_at
FROM hospitals
