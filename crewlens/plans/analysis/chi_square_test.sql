WITH cells AS (
    SELECT count(*) AS n,
           count(*) FILTER (recent_training = 0 AND attrit_flag = 0)::HUGEINT AS a,
           count(*) FILTER (recent_training = 0 AND attrit_flag = 1)::HUGEINT AS b,
           count(*) FILTER (recent_training = 1 AND attrit_flag = 0)::HUGEINT AS c,
           count(*) FILTER (recent_training = 1 AND attrit_flag = 1)::HUGEINT AS d
    FROM {{recent_training_flags}}
), test AS (
    SELECT n,
           n * greatest(abs(a * d - b * c) - n / 2, 0) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi2
    FROM cells
), tails AS (
    -- Twice the normal density beyond the statistic's root, integrated over u, where x = root + exp(u).
    SELECT 2 * 0.01 * sum(exp(u - (sqrt(chi2) + exp(u)) ** 2 / 2)) / sqrt(2 * pi()) AS p
    FROM (SELECT *, unnest(range(-4000, 4000)) / 100 AS u FROM test)
)
SELECT n, chi2, CASE WHEN chi2 IS NOT NULL THEN 1 END AS dof, (SELECT if(p < 1e-15, 0, p) FROM tails) AS p_value
FROM test
