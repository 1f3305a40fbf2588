"""Registry of all queries and jobs, keyed by name."""

from crewlens.plans.analysis import (
    distributions,
    exports,
    features,
    overview,
    refresh,
    training_effect,
)
from crewlens.plans.audits import cleaning, constraints, conventions
from crewlens.plans.building import (
    backfill,
    employees,
    extract,
    facts,
    lookups,
    migration,
    reviewers,
    warehouse,
)
from crewlens.plans.hierarchy import calibration, leads
from crewlens.plans.insights import (
    departments,
    follow_up,
    history,
    movements,
    participation,
    pay,
    retention,
)
from crewlens.plans.intake import reviews, staff
from crewlens.plans.models import attrition as attrition_models
from crewlens.plans.models import performance as performance_models
from crewlens.plans.models import segments
from crewlens.plans.privacy import erasure, release
from crewlens.plans.reports import (
    adhoc,
    attrition,
    engagement,
    performance,
    programs,
    publish,
)
from crewlens.sources import jdbc
from crewlens.streaming import inbox, sentiment
from crewlens.streaming import performance as performance_streams

JOBS = {
    job.__name__: job
    for job in (
        # Ingestion and warehouse build
        extract.ingest_extract_csv,
        extract.validate_extract,
        jdbc.read_database,
        migration.migrate_database,
        warehouse.build_warehouse,
        warehouse.store_tables,
        lookups.dim_departments,
        lookups.dim_job_roles,
        employees.load_employees,
        employees.derive_email,
        employees.pseudonymize_names,
        employees.repair_job_ids,
        reviewers.pick_reviewer,
        reviewers.pick_other_reviewer,
        facts.load_survey_responses,
        facts.load_initial_reviews,
        facts.expand_training,
        facts.expand_benefits,
        facts.assign_ids,
        backfill.employee_month_grid,
        backfill.sample_months,
        backfill.backfill_reviews,
        # Incremental loads
        reviews.append_reviews,
        reviews.merge_review_corrections,
        staff.merge_extract,
        # Audits
        constraints.audit_unique,
        constraints.audit_foreign_keys,
        constraints.audit_not_null,
        constraints.audit_lengths,
        conventions.audit_value_domains,
        conventions.audit_reviewer_rules,
        conventions.audit_repeated_facts,
        cleaning.clean_warehouse,
        # Privacy
        erasure.erase_employees,
        release.release_deidentified_dataset,
        # Reports
        publish.publish_reports,
        performance.latest_review,
        performance.below_department_average,
        performance.score_distribution,
        performance.monthly_performance,
        performance.reviewer_effectiveness,
        engagement.department_sentiment,
        engagement.department_engagement_rank,
        engagement.engagement_by_tenure,
        engagement.surveyed_not_reviewed,
        engagement.running_engagement,
        programs.training_vs_performance,
        programs.top_training_programs,
        programs.no_recent_training,
        programs.benefit_adoption,
        attrition.attrition_by_department,
        adhoc.run_sql,
        # Analysis
        exports.publish_analysis,
        exports.department_kpis,
        exports.performance_trend,
        overview.table_counts,
        overview.employee_preview,
        features.employee_features,
        features.recent_training_flags,
        refresh.refresh_employee_features,
        distributions.describe_columns,
        distributions.histogram,
        distributions.correlation_matrix,
        distributions.attrition_correlation,
        training_effect.median_split,
        training_effect.welch_t_test,
        training_effect.contingency_table,
        training_effect.chi_square_test,
        training_effect.linear_fit,
        training_effect.fitted_line,
        training_effect.scatter_counts,
        training_effect.training_slope_bootstrap,
        # Insights
        departments.department_scorecard,
        departments.department_performance_series,
        departments.performance_forecast,
        history.quarter_end_snapshots,
        history.engagement_decline_alerts,
        history.training_before_after,
        retention.attrition_cube,
        retention.retention_curve,
        retention.benefit_holder_attrition,
        movements.headcount_bridge,
        movements.attrition_drivers,
        participation.survey_participation,
        participation.approx_distinct_responders,
        follow_up.overdue_reviews,
        follow_up.training_completion,
        pay.pay_position,
        pay.gender_pay_gap,
        pay.approx_income_quantiles,
        # Hierarchy
        leads.reviewer_chains,
        leads.reviewer_span_rollup,
        calibration.calibration_groups,
        calibration.calibrated_scores,
        # Models
        attrition_models.attrition_risk_scores,
        attrition_models.attrition_odds_ratios,
        performance_models.performance_regression,
        segments.employee_segments,
        # Streams
        inbox.stream_review_intake,
        inbox.stream_submission_windows,
        performance_streams.stream_latest_review,
        performance_streams.stream_monthly_performance,
        sentiment.stream_department_sentiment,
    )
}
