WITH chapters(letters, chapter) AS (VALUES
    ('AB', 'Infectious & Parasitic'), ('C', 'Neoplasms'), ('D', 'Blood & Immune'),
    ('E', 'Endocrine & Metabolic'), ('F', 'Mental & Behavioral'), ('G', 'Nervous System'),
    ('H', 'Eye/Ear'), ('I', 'Circulatory System'), ('J', 'Respiratory System'),
    ('K', 'Digestive System'), ('L', 'Skin & Subcutaneous'), ('M', 'Musculoskeletal'),
    ('N', 'Genitourinary'), ('O', 'Pregnancy & Childbirth'), ('P', 'Perinatal'),
    ('Q', 'Congenital Malformations'), ('R', 'Symptoms & Signs'), ('ST', 'Injury & Trauma'),
    ('Z', 'Health Status Factors')
)
SELECT d.* EXCLUDE (loaded_at), coalesce(chapter, 'Other') AS icd_chapter, loaded_at
FROM (SELECT * REPLACE (upper(trim(icd_code, ' ')) AS icd_code) FROM diagnoses) d
LEFT JOIN (SELECT unnest(split(letters, '')) AS letter, chapter FROM chapters)
    ON letter = icd_code[1]
