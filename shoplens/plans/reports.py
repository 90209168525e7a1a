"""End-to-end report runs that write named result sets, and the headline summary.

Each result set is written to ``<out_dir>/<name>`` with overwrite semantics, so
a rerun replaces results instead of appending. A run that was stopped half way
continues where it stopped if its sources are still the same; after a finished
run everything is written anew. The manifest counts rows from the written sets.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import churn, cohort, delivery, master, models, quality, revenue, rfm
from shoplens.plans.customers import purchase_frequency
from shoplens.sources.marks import read_mark, source_state, write_mark
from shoplens.sources.tables import TABLE_NAMES, Tables, table_path


def write_results(spark: SparkSession, out_dir: str, results: list[tuple[str, Callable[[], DataFrame]]],
                  run: str | None = None) -> DataFrame:
    """Write each (name, builder) under ``out_dir``/name and return the (result_name, rows) manifest.

    With ``run``, a set that this run has already written is kept.
    """
    rows, base = [], out_dir.rstrip("/")
    for name, build in results:
        path, mark = f"{base}/{name}", f"{base}/marks/{name}"
        if run is None or read_mark(spark, mark) != run:
            if run is not None:
                write_mark(spark, mark, "unfinished")
            build().write.mode("overwrite").parquet(path)
            if run is not None:
                write_mark(spark, mark, run)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "result_name string, rows bigint")


class Analysis:
    """Shared intermediate results of one run: the master table and the RFM persons, built once."""

    def __init__(self, t: Tables, master_path: str | None = None):
        self.t = t
        self.master_path = master_path
        self._master = self._scores = self._labels = self._models = None

    @property
    def master(self) -> DataFrame:
        if self._master is None:
            self._master = (master.write_master(self.t, self.master_path) if self.master_path
                            else master.master_table(self.t))
        return self._master

    @property
    def delivered(self) -> DataFrame:
        return master.delivered_rows(self.master)

    def delivered_with(self, columns: list[str]) -> DataFrame:
        """The delivered rows for a reader of ``columns`` only: without a written master, no others are built."""
        return self.delivered if self.master_path else master.delivered_rows(master.master_table(self.t, columns))

    @property
    def scores(self) -> DataFrame:
        if self._scores is None:
            self._scores = rfm.rfm_master_scores(self.delivered_with(rfm.MASTER_COLUMNS)).checkpoint(eager=True)
        return self._scores

    @property
    def labels(self) -> DataFrame:
        if self._labels is None:
            self._labels = churn.churn_labels_master(self.scores)
        return self._labels

    @property
    def models(self) -> models.ChurnModels:
        if self._models is None:
            self._models = models.ChurnModels.of(churn.with_churn_label(self.scores))
        return self._models


def business_summary(a: Analysis) -> DataFrame:
    """Six headline figures as (metric, value)."""
    d = a.delivered_with(["order_status", "payment_value", "delivery_days", "review_score"])
    in_range = F.col("delivery_days").between(0, 60)
    facts = d.agg(F.sum("payment_value").cast("double").alias("total_revenue"),
                  F.avg(F.when(in_range, F.col("delivery_days"))).alias("avg_delivery_days"),
                  F.avg("review_score").alias("avg_review_score"))
    first = revenue.avg_first_payment_per_order(a.t).select("avg_first_payment").scalar()
    people = a.labels.agg(F.struct(F.avg(F.col("churned").cast("double")).alias("churn_rate"),
                                   F.count_if(F.col("segment") == "Champions").cast("double").alias("champions"))
                          ).scalar()
    wide = facts.select("*", first.alias("avg_order_value"), people.alias("_people")).select("*", "_people.*")
    names = ["total_revenue", "avg_order_value", "avg_delivery_days", "avg_review_score", "churn_rate", "champions"]
    pairs = ", ".join(f"'{n}', CAST({n} AS DOUBLE)" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) AS (metric, value)")


def chart_results(a: Analysis) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The nine data sets behind the analysis charts."""
    return [
        ("monthly_revenue_master", lambda: master.monthly_revenue_master(a.delivered)),
        ("top_categories_master", lambda: master.top_categories_master(a.delivered)),
        ("review_score_distribution", lambda: master.review_score_distribution(a.delivered)),
        ("rfm_segment_summary_master", lambda: rfm.rfm_segment_summary_master(rfm.rfm_segments_master(a.scores))),
        ("cohort_retention_matrix", lambda: cohort.cohort_retention_matrix(a.delivered)),
        ("roc_points", lambda: models.roc_points(a.models)),
        ("feature_importance", lambda: models.feature_importance(a.models)),
        ("confusion_matrix", lambda: models.confusion_matrix(a.models)),
        ("delivery_days_histogram", lambda: delivery.delivery_days_histogram(a.delivered)),
    ]


def chart_data_export(t: Tables, out_dir: str) -> DataFrame:
    """Write the nine chart data sets to ``out_dir`` and return the manifest."""
    a = Analysis(t, f"{out_dir.rstrip('/')}/_master")
    return write_results(t.spark, out_dir, chart_results(a))


def sql_report_results(t: Tables) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The fifteen results of the database report, in script order."""
    return [
        ("order_null_audit", lambda: quality.order_null_audit(t)),
        ("order_status_share", lambda: quality.order_status_share(t)),
        ("order_date_range", lambda: quality.order_date_range(t)),
        ("monthly_revenue_growth", lambda: revenue.monthly_revenue_growth(t)),
        ("top_categories", lambda: revenue.top_categories(t)),
        ("revenue_by_payment_type", lambda: revenue.revenue_by_payment_type(t)),
        ("purchase_frequency", lambda: purchase_frequency(t)),
        ("rfm_segments", lambda: rfm.rfm_segments(t)),
        # The summary reads the written segments, so both agree on tied tiles.
        ("rfm_segment_summary", None),
        ("cohort_retention", lambda: cohort.cohort_retention(t)),
        ("delivery_by_state", lambda: delivery.delivery_by_state(t)),
        ("late_delivery_buckets", lambda: delivery.late_delivery_buckets(t)),
        ("churn_flags", lambda: churn.churn_flags(t)),
        ("churn_rate", lambda: churn.churn_rate(t)),
        ("churn_rate_by_state", lambda: churn.churn_rate_by_state(t)),
    ]


def sql_report_run(t: Tables, out_dir: str) -> DataFrame:
    """Run the database report end to end, writing each result.

    A run stopped half way over the same sources goes on; any other call
    replaces all results.
    """
    spark = t.spark
    base = out_dir.rstrip("/")
    state, stopped = source_state(spark, [table_path(t.base_dir, name, t.fmt) for name in TABLE_NAMES]), read_mark(spark, f"{base}/marks/run")
    run = stopped if stopped and stopped.startswith(f"{state} ") else f"{state} {uuid.uuid4().hex}"
    write_mark(spark, f"{base}/marks/run", run)
    results = []
    for name, build in sql_report_results(t):
        if build is None:
            def build(p=f"{base}/rfm_segments"):
                return rfm.rfm_segment_summary(spark.read.parquet(p))
        results.append((name, build))
    manifest = write_results(spark, out_dir, results, run)
    write_mark(spark, f"{base}/marks/run", "finished")
    return manifest


def notebook_report_run(t: Tables, out_dir: str) -> DataFrame:
    """Run the analysis-script workflow: profiles, master, charts, RFM, churn models, summary.

    The master table is written once and reused; both fitted models are saved
    under ``out_dir``/models.
    """
    base = out_dir.rstrip("/")
    a = Analysis(t, f"{base}/master_order_table")
    spark = t.spark
    results: list[tuple[str, Callable[[], DataFrame]]] = [
        ("table_profile", lambda: quality.table_profile(t)),
        ("order_column_null_profile", lambda: quality.order_column_null_profile(t)),
        ("order_status_counts", lambda: quality.order_status_counts(t)),
        ("order_first_last_date", lambda: quality.order_first_last_date(t)),
        ("master_row_counts", lambda: master.master_row_counts(a.master)),
    ]
    manifest = write_results(spark, base, results)
    quality.table_profile(t, ("shop_sellers",)).write.mode("overwrite").parquet(f"{base}/seller_profile")
    charts = write_results(spark, base, [("chart_data_export", lambda: write_results(spark, f"{base}/charts", chart_results(a)))])
    later: list[tuple[str, Callable[[], DataFrame]]] = [
        ("rfm_segments_master", lambda: rfm.rfm_segments_master(a.scores)),
        ("churn_labels_master", lambda: a.labels),
        ("churn_summary", lambda: churn.churn_summary(a.labels)),
        ("churn_split", lambda: a.models.split),
        ("churn_model_lr", lambda: a.models.lr_scores),
        ("churn_model_rf", lambda: a.models.rf_scores),
        ("model_auc", lambda: models.model_auc(a.models)),
        ("classification_report", lambda: models.classification_report(a.models)),
        ("business_summary", lambda: business_summary(a)),
    ]
    rest = write_results(spark, base, later)
    a.models.lr.write().overwrite().save(f"{base}/models/logistic_regression")
    a.models.rf.write().overwrite().save(f"{base}/models/random_forest")
    master_rows = spark.createDataFrame([("master_order_table", a.master.count())], "result_name string, rows bigint")
    return manifest.unionByName(master_rows).unionByName(charts).unionByName(rest)
