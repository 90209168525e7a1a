"""Daily delivered orders and revenue, kept current as order rows stream in.

Orders stream in (late rows included); payments are a static table reduced
once to one total per order. Repeated order rows are dropped by a streaming
de-duplication on order_id with no watermark, so a row arriving late still
lands in its own purchase date. The per-date result is small (one row per
day), so every micro-batch rewrites it whole: a restarted batch rewrites the
same rows, and the checkpoint keeps progress so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import is_delivered
from shoplens.plans.common import order_payment_totals
from shoplens.session import work_dir
from shoplens.sources.tables import Tables, table_path
from shoplens.streaming.common import order_stream, use_disk_state_store


def daily_revenue_stream(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """Streaming aggregation: (purchase_date, orders, revenue) over delivered, distinct orders."""
    delivered = (orders.filter(is_delivered("order_status"))
                 .select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
                 .dropDuplicates(["order_id"]))
    joined = delivered.filter(F.col("purchase_date").isNotNull()).join(paid, "order_id", "left")
    return joined.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def run_daily_revenue(spark: SparkSession, orders_source: str, t: Tables, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every order row available now; return the per-date result table."""
    use_disk_state_store(spark)
    paid = order_payment_totals(t).select("order_id", "paid").checkpoint(eager=True)
    result_path = f"{out_dir}/daily_revenue"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (daily_revenue_stream(order_stream(spark, orders_source, max_files_per_trigger), paid)
             .writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(result_path).orderBy("purchase_date")


def streaming_daily_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return run_daily_revenue(spark, table_path(base_dir, "shop_orders"), t, work_dir(spark, "daily-revenue"))
