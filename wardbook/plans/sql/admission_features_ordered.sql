SELECT f.*
FROM admission_features f
JOIN stay_numbers n ON n.admission_id = f.admission_id AND n.number = f.prior_admission_count
