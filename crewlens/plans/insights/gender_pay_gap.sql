WITH paid AS (
    SELECT job_id, job_level,
           if(lower(gender) = 'female', monthly_income, NULL) AS hers,
           if(lower(gender) = 'male', monthly_income, NULL) AS his
    FROM employees
), compared AS (
    SELECT *, avg(his) OVER (PARTITION BY job_id, job_level) AS his_at_her_level,
           hers IS NOT NULL AND job_level IS NOT NULL AND his_at_her_level IS NOT NULL AS is_matched
    FROM paid
    WHERE coalesce(hers, his) IS NOT NULL
)
SELECT job_id, job_title, count(hers) AS women, count(his) AS men,
       100 * (1 - avg(hers) / nullif(avg(his), 0)) AS gap_pct,
       count(*) FILTER (is_matched) AS matched_women,
       100 * (1 - sum(hers) FILTER (is_matched) / nullif(sum(his_at_her_level) FILTER (is_matched), 0))
           AS same_level_gap_pct
FROM compared
JOIN job_roles USING (job_id)
GROUP BY job_id, job_title
