"""Each person's latest delivered purchase and delivered order count, kept current.

Orders stream in; accounts are static. A streaming de-duplication on order_id
(no watermark: late rows still count) feeds a per-person streaming aggregation
in update mode. Each micro-batch's changed persons are upserted into a keyed
table kept as a change log: the batch's rows go to their own ``batch=<id>``
folder (rewritten whole if the batch is replayed after a restart), and the
current table is the latest row per person. Writes grow with the batch, not
with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import is_delivered
from shoplens.plans.common import accounts
from shoplens.session import work_dir
from shoplens.sources.tables import Tables, table_path
from shoplens.streaming.common import order_stream, use_disk_state_store

PERSON = "customer_unique_id"


def last_purchase_stream(orders: DataFrame, persons: DataFrame) -> DataFrame:
    delivered = (orders.filter(is_delivered("order_status"))
                 .select("order_id", "customer_id", "order_purchase_timestamp")
                 .dropDuplicates(["order_id"]))
    return (delivered.join(persons, "customer_id").groupBy(PERSON)
            .agg(F.max("order_purchase_timestamp").alias("last_purchase"),
                 F.count(F.lit(1)).alias("delivered_orders")))


def current_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted table: the latest change per person."""
    changes = spark.read.parquet(f"{table_dir}/changes")
    latest = changes.groupBy(PERSON).agg(F.max_by(F.struct("last_purchase", "delivered_orders"), "batch").alias("s"))
    return latest.select(PERSON, "s.last_purchase", F.col("s.delivered_orders").cast("long").alias("delivered_orders"))


def run_last_purchase(spark: SparkSession, orders_source: str, t: Tables, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    use_disk_state_store(spark)
    persons = accounts(t, PERSON).checkpoint(eager=True)
    table_dir = f"{out_dir}/state"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/changes/batch={batch_id}")

    query = (last_purchase_stream(order_stream(spark, orders_source, max_files_per_trigger), persons)
             .writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_state(spark, table_dir).orderBy(PERSON)


def streaming_customer_last_purchase_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return run_last_purchase(spark, table_path(base_dir, "shop_orders"), t, work_dir(spark, "last-purchase"))
