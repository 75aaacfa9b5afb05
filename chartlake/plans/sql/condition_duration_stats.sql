SELECT condition_cd, count(*) AS cases, count(days) AS closed_cases, avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
    max(days)::INT AS max_days
FROM (SELECT *, if(abatement >= onset, abatement - onset, NULL) AS days FROM condition_cases)
WHERE onset IS NOT NULL
GROUP BY condition_cd
