WITH sides AS (
    SELECT count(hi) AS n_hi, count(lo) AS n_lo, avg(hi) AS mean_hi, avg(lo) AS mean_lo,
           var_samp(hi) / n_hi AS a, var_samp(lo) / n_lo AS b
    FROM (SELECT if(cohort = 'high', latest_perf_score, NULL) AS hi, if(cohort = 'low', latest_perf_score, NULL) AS lo
          FROM {{median_split}})
), test AS (
    SELECT n_hi, n_lo, mean_hi, mean_lo,
           CASE WHEN a + b > 0 THEN (mean_hi - mean_lo) / sqrt(a + b) END AS t_stat,
           CASE WHEN a + b > 0 THEN (a + b) ** 2 / (a ** 2 / (n_hi - 1) + b ** 2 / (n_lo - 1)) END AS dof
    FROM sides
), tails AS (
    -- Twice the density beyond |t|, integrated over u, where x = |t| + exp(u).
    SELECT 2 * 0.01 * sum(exp(u + lgamma((dof + 1) / 2) - lgamma(dof / 2) - ln(dof * pi()) / 2
                              - (dof + 1) / 2 * ln(1 + (abs(t_stat) + exp(u)) ** 2 / dof))) AS p
    FROM (SELECT *, unnest(range(-4000, 4000)) / 100 AS u FROM test)
)
SELECT *, (SELECT if(p < 1e-15, 0, p) FROM tails) AS p_value
FROM test
