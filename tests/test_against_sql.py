"""Jobs compared with their reference SQL in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from forkline.plans import datasets as D
from forkline.plans import profiling as P

from conftest import assert_same_rows, duck

CASES = [
    ("filter_restaurants", D.filter_restaurants_job, D.FILTER_RESTAURANTS_SQL, ["business_id"]),
    ("restaurant_reviews", D.restaurant_reviews_job, D.RESTAURANT_REVIEWS_JOB_SQL, ["review_id"]),
    ("category_vocabulary", D.category_vocabulary_job, D.CATEGORY_VOCABULARY_SQL, ["category"]),
    ("business_category_vectors", D.business_category_vectors_job, D.BUSINESS_CATEGORY_VECTORS_SQL,
     ["business_id"]),
    ("dedup_repeat_ratings", D.dedup_repeat_ratings_job, D.DEDUP_REPEAT_RATINGS_SQL, ["review_id"]),
    ("k_core_filter", D.k_core_filter_job, D.K_CORE_FILTER_SQL, ["review_id"]),
    ("chronological_split", D.chronological_split_job, D.CHRONOLOGICAL_SPLIT_SQL, ["review_id"]),
    ("split_report", D.split_report_job, D.SPLIT_REPORT_SQL, ["split"]),
    ("temporal_split", D.temporal_split_job, D.TEMPORAL_SPLIT_SQL, ["review_id"]),
    ("build_interaction_dataset", D.build_interaction_dataset_job, D.BUILD_INTERACTION_DATASET_SQL,
     ["review_id"]),
    ("build_id_mappings", D.build_id_mappings_job, D.BUILD_ID_MAPPINGS_SQL, ["kind", "id"]),
    ("build_enriched_dataset", D.build_enriched_dataset_job, D.BUILD_ENRICHED_DATASET_SQL, ["review_id"]),
    ("review_correlation_matrix", P.review_correlation_matrix_job, P.REVIEW_CORRELATION_MATRIX_SQL, ["a", "b"]),
    ("table_overview", P.table_overview_job, P.TABLE_OVERVIEW_SQL, ["column"]),
    ("preview_reviews", P.preview_reviews_job, P.PREVIEW_REVIEWS_SQL, ["review_id"]),
    ("missing_values", P.missing_values_job, P.MISSING_VALUES_SQL, ["column"]),
    ("duplicate_rows", P.duplicate_rows_job, P.DUPLICATE_ROWS_SQL, ["table_name"]),
    ("rating_summary", P.rating_summary_job, P.RATING_SUMMARY_SQL, ["n"]),
    ("rating_distribution", P.rating_distribution_job, P.RATING_DISTRIBUTION_SQL, ["rating"]),
    ("monthly_rating_trend", P.monthly_rating_trend_job, P.MONTHLY_RATING_TREND_SQL, ["year", "month"]),
    ("top_cities", P.top_cities_job, P.TOP_CITIES_SQL, ["position"]),
    ("rated_cities", P.rated_cities_job, P.RATED_CITIES_SQL, ["list", "position"]),
    ("rated_businesses", P.rated_businesses_job, P.RATED_BUSINESSES_SQL, ["list", "position"]),
    ("describe_review_columns", P.describe_review_columns_job, P.DESCRIBE_REVIEW_COLUMNS_SQL, ["column"]),
    ("reviews_per_user_profile", P.reviews_per_user_profile_job, P.REVIEWS_PER_USER_PROFILE_SQL, ["n_reviews"]),
    ("factor_coverage", P.factor_coverage_job, P.FACTOR_COVERAGE_SQL, ["kind"]),
    ("factor_summary", P.factor_summary_job, P.FACTOR_SUMMARY_SQL, ["kind"]),
    ("load_factor_vectors", P.load_factor_vectors_job, P.LOAD_FACTOR_VECTORS_SQL, ["kind", "id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, name, job, sql, key):
    expected = duck(sf_dir).execute(sql).df()
    assert_same_rows(job(spark, sf_dir), expected, key)


from forkline.plans import monitoring as M

STREAM_CASES = [
    ("mean_latency", M.mean_latency_job, M.MEAN_LATENCY_SQL, ["window_start"]),
    ("latency_quantiles", M.latency_quantiles_job, M.LATENCY_QUANTILES_SQL, ["window_start"]),
    ("request_rate", M.request_rate_job, M.REQUEST_RATE_SQL, ["window_start", "status_class"]),
    ("error_rate", M.error_rate_job, M.ERROR_RATE_SQL, ["window_start"]),
    ("service_metrics_stream", M.service_metrics_stream_job, M.SERVICE_METRICS_STREAM_SQL,
     ["window_start", "metric"]),
    ("latency_summary", M.latency_summary_job, M.LATENCY_SUMMARY_SQL, ["handler", "deployment"]),
    ("engagement_retention", M.engagement_retention_job, M.ENGAGEMENT_RETENTION_SQL, ["day"]),
    ("service_requirements_report", M.service_requirements_report_job, M.SERVICE_REQUIREMENTS_REPORT_SQL,
     ["day", "deployment"]),
    ("ab_compare", M.ab_compare_job, M.AB_COMPARE_SQL, ["deployment"]),
]


@pytest.mark.parametrize("name,job,sql,key", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_monitoring_matches_sql(spark, sf_dir, name, job, sql, key):
    expected = duck(sf_dir).execute(sql).df()
    assert_same_rows(job(spark, sf_dir), expected, key)


from forkline.plans import models_eval as V

EVAL_CASES = [
    ("regression_metrics", V.regression_metrics_job, V.REGRESSION_METRICS_SQL, ["model_version"]),
    ("rounded_accuracy", V.rounded_accuracy_job, V.ROUNDED_ACCURACY_SQL, ["model_version"]),
    ("compare_model_variants", V.compare_model_variants_job, V.COMPARE_MODEL_VARIANTS_SQL, ["model_version"]),
    ("model_error_by_city", V.model_error_by_city_job, V.MODEL_ERROR_BY_CITY_SQL, ["model_version", "city"]),
    ("prediction_histogram", V.prediction_histogram_job, V.PREDICTION_HISTOGRAM_SQL, ["model_version", "bin"]),
    ("prediction_box_summary", V.prediction_box_summary_job, V.PREDICTION_BOX_SUMMARY_SQL, ["model_version"]),
    ("prediction_drift", V.prediction_drift_job, V.PREDICTION_DRIFT_SQL, ["model_version", "week"]),
    ("quality_gate", V.quality_gate_job, V.QUALITY_GATE_SQL, ["model_version", "week"]),
]


@pytest.mark.parametrize("name,job,sql,key", EVAL_CASES, ids=[c[0] for c in EVAL_CASES])
def test_evaluation_matches_sql(spark, sf_dir, name, job, sql, key):
    expected = duck(sf_dir).execute(sql).df()
    assert_same_rows(job(spark, sf_dir), expected, key)


from forkline.plans import feed as FD
from forkline.plans import feedback as FB
from forkline.plans import live_ratings as LR

FEED_CASES = [
    ("feed_validation_report", FD.feed_validation_report_job, FD.FEED_VALIDATION_REPORT_SQL, ["feed_file", "status"]),
    ("ingest_review_feed", FD.ingest_review_feed_job, FD.INGEST_REVIEW_FEED_SQL, ["feed_file", "line_no"]),
    ("recommendation_feedback", FB.recommendation_feedback_job, FB.RECOMMENDATION_FEEDBACK_SQL, ["review_id"]),
    ("live_business_ratings", LR.live_business_ratings_job, LR.LIVE_BUSINESS_RATINGS_SQL, ["business_id"]),
    ("upsert_reviews_from_feed", FD.upsert_reviews_from_feed_job, FD.UPSERT_REVIEWS_FROM_FEED_SQL, ["review_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", FEED_CASES, ids=[c[0] for c in FEED_CASES])
def test_feed_matches_sql(spark, sf_dir, name, job, sql, key):
    expected = duck(sf_dir).execute(sql).df()
    assert_same_rows(job(spark, sf_dir), expected, key)


from forkline.plans import quality as Q

QUALITY_CASES = [
    ("city_spelling_variants", Q.city_spelling_variants_job, Q.CITY_SPELLING_VARIANTS_SQL, ["city_key", "city"]),
    ("log_arrival_delay", Q.log_arrival_delay_job, Q.LOG_ARRIVAL_DELAY_SQL, ["day"]),
    ("feed_late_landing", Q.feed_late_landing_job, Q.FEED_LATE_LANDING_SQL, ["feed_file"]),
]


@pytest.mark.parametrize("name,job,sql,key", QUALITY_CASES, ids=[c[0] for c in QUALITY_CASES])
def test_quality_matches_sql(spark, sf_dir, name, job, sql, key):
    expected = duck(sf_dir).execute(sql).df()
    assert_same_rows(job(spark, sf_dir), expected, key)
