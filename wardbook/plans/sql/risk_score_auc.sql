-- The Mann-Whitney statistic, from mid-ranks.
SELECT
    admit_year, age_group,
    sum(readmitted_30_days) AS positives,
    sum(NOT readmitted_30_days) AS negatives,
    (sum(mid_rank) FILTER (readmitted_30_days) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM admission_features_ordered
    WHERE readmitted_30_days IS NOT NULL
    WINDOW by_score AS (PARTITION BY admit_year, age_group ORDER BY readmission_risk_score)
)
GROUP BY admit_year, age_group
