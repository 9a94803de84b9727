SELECT
    risk_tier,
    (10 * floor(readmission_risk_score / 10))::BIGINT AS score_band,
    count(*) AS stays,
    sum(readmitted_30_days) AS readmissions,
    round(10000 * sum(readmitted_30_days) / count(*)) / 100 AS readmission_rate_pct,
    round(100 * sum(readmission_risk_score) / count(*)) / 100 AS avg_risk_score,
    count(*) - count(los_days) AS unknown_los
FROM admission_features_ordered
WHERE readmitted_30_days IS NOT NULL
GROUP BY ALL
