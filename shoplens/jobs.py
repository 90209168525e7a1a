"""Run each analysis from an export folder: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds the eight exports as ``<table>.parquet``. Jobs that write
(master table, audits, report runs, ingestion, streams) put their output in a
new folder below the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (affinity, churn, cohort, customers, delivery, forecast, late_forecast, master, models, quality, reports, revenue,
                            review_insight, rfm, segments_over_time)
from shoplens.session import job_dir, work_dir
from shoplens.sources.tables import Tables, table_path


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


def _delivered(spark, base_dir) -> DataFrame:
    return master.delivered_rows(master.master_table(_t(spark, base_dir)))


def _delivered_for_scoring(spark, base_dir) -> DataFrame:
    return master.delivered_rows(master.master_table(_t(spark, base_dir), rfm.MASTER_COLUMNS))


def _values(spark, base_dir) -> DataFrame: return rfm.rfm_master_values(_delivered_for_scoring(spark, base_dir))
def _scores(spark, base_dir) -> DataFrame: return rfm.rfm_master_scores(_delivered_for_scoring(spark, base_dir))


def _analysis(spark, base_dir) -> reports.Analysis:
    return reports.Analysis(_t(spark, base_dir))


# Data quality
def order_null_audit(spark, base_dir): return quality.order_null_audit(_t(spark, base_dir))
def order_status_share(spark, base_dir): return quality.order_status_share(_t(spark, base_dir))
def order_date_range(spark, base_dir): return quality.order_date_range(_t(spark, base_dir))
def order_column_null_profile(spark, base_dir): return quality.order_column_null_profile(_t(spark, base_dir))
def order_status_counts(spark, base_dir): return quality.order_status_counts(_t(spark, base_dir))
def order_first_last_date(spark, base_dir): return quality.order_first_last_date(_t(spark, base_dir))
def table_profile(spark, base_dir): return quality.table_profile(_t(spark, base_dir))
def table_null_profile(spark, base_dir): return quality.table_null_profile(_t(spark, base_dir))
def repeated_row_audit(spark, base_dir): return quality.repeated_row_audit(_t(spark, base_dir))
def referential_integrity_audit(spark, base_dir): return quality.referential_integrity_audit(_t(spark, base_dir))
def order_delivery_times(spark, base_dir): return quality.order_delivery_times(_t(spark, base_dir))


def delivery_date_anomalies(spark, base_dir):
    return quality.delivery_date_anomalies(_t(spark, base_dir), work_dir(spark, "date-anomalies"))


# Revenue
def monthly_revenue_growth(spark, base_dir): return revenue.monthly_revenue_growth(_t(spark, base_dir))
def top_categories(spark, base_dir): return revenue.top_categories(_t(spark, base_dir))
def top_categories_english(spark, base_dir): return revenue.top_categories_english(_t(spark, base_dir))
def category_revenue_share(spark, base_dir): return revenue.category_revenue_share(_t(spark, base_dir))
def revenue_by_payment_type(spark, base_dir): return revenue.revenue_by_payment_type(_t(spark, base_dir))
def monthly_order_volume(spark, base_dir): return revenue.monthly_order_volume(_t(spark, base_dir))
def approx_monthly_unique_customers(spark, base_dir):
    return revenue.approx_monthly_unique_customers(_t(spark, base_dir))
def avg_first_payment_per_order(spark, base_dir): return revenue.avg_first_payment_per_order(_t(spark, base_dir))


# Master table and the analyses drawn from it
def master_order_table(spark, base_dir):
    return master.write_master(_t(spark, base_dir), work_dir(spark, "master"))


def master_row_counts(spark, base_dir): return master.master_row_counts(master.master_totals(_t(spark, base_dir)))
def monthly_revenue_master(spark, base_dir):
    return master.monthly_revenue_master(master.delivered_rows(master.master_totals(_t(spark, base_dir))))


def top_categories_master(spark, base_dir): return master.top_categories_master(_delivered(spark, base_dir))
def review_score_distribution(spark, base_dir): return master.review_score_distribution(_delivered(spark, base_dir))


# Customers and RFM
def purchase_frequency(spark, base_dir): return customers.purchase_frequency(_t(spark, base_dir))
def customer_person_profile(spark, base_dir): return customers.customer_person_profile(_t(spark, base_dir))
def rfm_segments(spark, base_dir): return rfm.rfm_segments(_t(spark, base_dir))


def rfm_segment_summary(spark, base_dir): return rfm.rfm_segment_summary(rfm.rfm_segments(_t(spark, base_dir)))


def rfm_segments_master(spark, base_dir): return rfm.rfm_segments_master(_scores(spark, base_dir))
def rfm_segment_summary_master(spark, base_dir): return rfm.rfm_segment_summary_master(_scores(spark, base_dir))
def rfm_quartile_edges(spark, base_dir): return rfm.rfm_quartile_edges(_values(spark, base_dir))
def approx_rfm_quartile_edges(spark, base_dir): return rfm.approx_rfm_quartile_edges(_values(spark, base_dir))
def outreach_list(spark, base_dir): return rfm.outreach_list(_scores(spark, base_dir))
def winback_targets(spark, base_dir): return rfm.winback_targets(_scores(spark, base_dir))


def segment_revenue_share(spark, base_dir): return rfm.segment_revenue_share(rfm.rfm_segments(_t(spark, base_dir)))
def churn_rate_by_segment(spark, base_dir): return rfm.churn_rate_by_segment(rfm.rfm_segments(_t(spark, base_dir)))


# Cohorts
def cohort_retention(spark, base_dir): return cohort.cohort_retention(_t(spark, base_dir))
def state_cohort_retention(spark, base_dir): return cohort.state_cohort_retention(_t(spark, base_dir))
def cohort_retention_matrix(spark, base_dir): return cohort.cohort_retention_matrix(_delivered(spark, base_dir))
def cohort_revenue_retention(spark, base_dir): return cohort.cohort_revenue_retention(_t(spark, base_dir))


# Churn
def churn_flags(spark, base_dir): return churn.churn_flags(_t(spark, base_dir))
def churn_rate(spark, base_dir): return churn.churn_rate(_t(spark, base_dir))
def churn_rate_by_state(spark, base_dir): return churn.churn_rate_by_state(_t(spark, base_dir))
def churn_rate_history(spark, base_dir): return churn.churn_rate_history(_t(spark, base_dir))
def repeat_purchase_interval(spark, base_dir): return churn.repeat_purchase_interval(_t(spark, base_dir))
def churn_value_by_status(spark, base_dir): return churn.churn_value_by_status(churn.churn_flags(_t(spark, base_dir)))
def churn_labels_master(spark, base_dir): return churn.churn_labels_master(_scores(spark, base_dir))


def churn_summary(spark, base_dir):
    return churn.churn_summary(churn.with_churn_label(_values(spark, base_dir)))


# Delivery and satisfaction
def delivery_by_state(spark, base_dir): return delivery.delivery_by_state(_t(spark, base_dir))
def late_delivery_buckets(spark, base_dir): return delivery.late_delivery_buckets(_t(spark, base_dir))
def late_review_slope(spark, base_dir): return delivery.late_review_slope(_t(spark, base_dir))
def late_delivery_by_state(spark, base_dir): return delivery.late_delivery_by_state(_t(spark, base_dir))
def seller_delivery_performance(spark, base_dir): return delivery.seller_delivery_performance(_t(spark, base_dir))
def delivery_days_histogram(spark, base_dir): return delivery.delivery_days_histogram(_delivered(spark, base_dir))
def delivery_days_by_review_score(spark, base_dir):
    return delivery.delivery_days_by_review_score(_delivered(spark, base_dir))
def approx_delivery_days_quantiles(spark, base_dir):
    return delivery.approx_delivery_days_quantiles(_t(spark, base_dir))


def review_complaint_words(spark, base_dir): return review_insight.review_complaint_words(_t(spark, base_dir))
def review_score_drivers(spark, base_dir): return review_insight.review_score_drivers(_t(spark, base_dir))


# Churn models
def churn_split(spark, base_dir): return _analysis(spark, base_dir).models.split
def churn_model_lr(spark, base_dir): return _analysis(spark, base_dir).models.lr_scores
def churn_model_rf(spark, base_dir): return _analysis(spark, base_dir).models.rf_scores
def model_auc(spark, base_dir): return models.model_auc(_analysis(spark, base_dir).models)
def classification_report(spark, base_dir): return models.classification_report(_analysis(spark, base_dir).models)
def roc_points(spark, base_dir): return models.roc_points(_analysis(spark, base_dir).models)
def feature_importance(spark, base_dir): return models.feature_importance(_analysis(spark, base_dir).models)
def confusion_matrix(spark, base_dir): return models.confusion_matrix(_analysis(spark, base_dir).models)


def churn_risk_scores(spark, base_dir):
    a = _analysis(spark, base_dir)
    return models.churn_risk_scores(a.models, a.labels)


def churn_model_no_recency(spark, base_dir): return models.churn_model_no_recency(_analysis(spark, base_dir).models)
def churn_recency_auc(spark, base_dir): return models.churn_recency_auc(churn.with_churn_label(_values(spark, base_dir)))


# Summary and report runs
def business_summary(spark, base_dir): return reports.business_summary(_analysis(spark, base_dir))
def chart_data_export(spark, base_dir): return reports.chart_data_export(_t(spark, base_dir), work_dir(spark, "charts"))
def sql_report_run(spark, base_dir, out_dir=None):
    return reports.sql_report_run(_t(spark, base_dir), out_dir or job_dir(spark, "sql-report", base_dir))


def notebook_report_run(spark, base_dir):
    return reports.notebook_report_run(_t(spark, base_dir), work_dir(spark, "notebook-report"))


# Over time
def first_delivery_retention(spark, base_dir): return delivery.first_delivery_retention(_t(spark, base_dir))
def category_affinity(spark, base_dir): return affinity.category_affinity(_t(spark, base_dir))
def winback_offers(spark, base_dir):
    return affinity.winback_offers(_t(spark, base_dir), rfm.winback_targets(_scores(spark, base_dir)))


def rfm_segment_migration(spark, base_dir): return segments_over_time.rfm_segment_migration(_t(spark, base_dir))


def winback_outcome(spark, base_dir):
    updates = [spark.read.parquet(table_path(base_dir, name)) for name in ("shop_order_updates", "shop_payment_updates")]
    return segments_over_time.winback_outcome(_t(spark, base_dir), *updates)


def churn_forecast(spark, base_dir, out_dir=None):
    return forecast.churn_forecast(_t(spark, base_dir), out_dir or work_dir(spark, "churn-forecast"))


def late_delivery_forecast(spark, base_dir, out_dir=None):
    updates = spark.read.parquet(table_path(base_dir, "shop_order_updates"))
    return late_forecast.late_delivery_forecast(_t(spark, base_dir), updates, out_dir or work_dir(spark, "late-forecast"))
