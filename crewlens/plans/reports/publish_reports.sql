FROM (VALUES
    ('latest_review', (SELECT count(*) FROM {{latest_review}})),
    ('department_engagement_rank', (SELECT count(*) FROM {{department_engagement_rank}})),
    ('engagement_by_tenure', (SELECT count(*) FROM {{engagement_by_tenure}})),
    ('below_department_average', (SELECT count(*) FROM {{below_department_average}})),
    ('surveyed_not_reviewed', (SELECT count(*) FROM {{surveyed_not_reviewed}})),
    ('running_engagement', (SELECT count(*) FROM {{running_engagement}})),
    ('training_vs_performance', (SELECT count(*) FROM {{training_vs_performance}})),
    ('top_training_programs', (SELECT count(*) FROM {{top_training_programs}})),
    ('benefit_adoption', (SELECT count(*) FROM {{benefit_adoption}})),
    ('attrition_by_department', (SELECT count(*) FROM {{attrition_by_department}})),
    ('score_distribution', (SELECT count(*) FROM {{score_distribution}})),
    ('monthly_performance', (SELECT count(*) FROM {{monthly_performance}})),
    ('reviewer_effectiveness', (SELECT count(*) FROM {{reviewer_effectiveness}})),
    ('no_recent_training', (SELECT count(*) FROM {{no_recent_training}})),
    ('department_sentiment', (SELECT count(*) FROM {{department_sentiment}}))
) AS published (report, row_count)
