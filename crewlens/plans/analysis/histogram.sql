WITH observed AS (
    SELECT column_name, value::BIGINT AS value
    FROM employees UNPIVOT (value FOR column_name IN (monthly_income, years_at_company))
), bins AS (
    SELECT column_name, min(value) AS a, max(value) AS b, unnest(generate_series(1, if(a < b, 10, 1)))::INTEGER AS bin
    FROM observed
    GROUP BY column_name
)
SELECT column_name, bin, a + (bin - 1) * (b - a) / 10 AS lo, a + bin * (b - a) / 10 AS hi,
       count(*) FILTER (bin = if(a < b, least(10, 1 + 10 * (value - a) // (b - a)), 1)) AS n
FROM bins
JOIN observed USING (column_name)
GROUP BY column_name, bin, a, b
ORDER BY column_name, bin
