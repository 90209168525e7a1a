"""The eight marketplace exports: declared schemas, keys, and a lazy loader.

Every export is read with its declared column names and types (timestamps as
``timestamp_ntz``), so no inference pass runs and a drifted export fails at
read time instead of giving silently different types.

Each table's key is the column set whose equal values mark copies of one row
(exports repeat rows exactly). De-duplicating on that key is the same as
dropping exact repeats, hashes far fewer bytes than a whole-row distinct, and
leaves the rows hash-partitioned by the key for the joins that follow.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _TS = T.StringType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS)),
    "shop_customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _I),
        ("customer_city", _S), ("customer_state", _S)),
    "shop_order_items": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", T.DecimalType(10, 2)),
        ("freight_value", T.DecimalType(10, 2))),
    "shop_products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_name_length", _I),
        ("product_description_length", _I), ("product_photos_qty", _I),
        ("product_weight_g", _I), ("product_length_cm", _I), ("product_height_cm", _I),
        ("product_width_cm", _I)),
    "shop_payments": _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", T.DecimalType(12, 2))),
    "shop_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _I),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS)),
    "shop_sellers": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _I), ("seller_city", _S),
        ("seller_state", _S)),
    "shop_category_names": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Columns whose equal values mark copies of the same row.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "shop_customers": ("customer_id",),
    "shop_order_items": ("order_id", "order_item_id"),
    "shop_products": ("product_id",),
    "shop_payments": ("order_id", "payment_sequential"),
    "shop_reviews": ("order_id", "review_id"),
    "shop_sellers": ("seller_id",),
    "shop_category_names": ("product_category_name",),
}

# Tables whose key never repeats in the export, so they need no de-duplication.
UNIQUE_TABLES = frozenset({"shop_products", "shop_sellers", "shop_category_names"})

# Columns that must hold a value in every row of each export.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("customer_id", "order_id"),
    "shop_customers": ("customer_city", "customer_id", "customer_unique_id",
                       "customer_zip_code_prefix"),
    "shop_order_items": ("freight_value", "order_id", "order_item_id", "price",
                         "product_id", "seller_id", "shipping_limit_date"),
    "shop_products": ("product_id",),
    "shop_payments": ("order_id", "payment_sequential"),
    "shop_reviews": ("order_id", "review_creation_date", "review_id"),
    "shop_sellers": ("seller_city", "seller_id", "seller_state", "seller_zip_code_prefix"),
    "shop_category_names": ("product_category_name", "product_category_name_english"),
}


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one export below ``base_dir`` (``<name>.<fmt>``)."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet",
               path: str | None = None, columns: dict[str, str] | None = None) -> DataFrame:
    """Read one export with its declared schema.

    ``columns`` gives the names in the file of columns that are called otherwise
    there. A file without one of the columns is an error.
    """
    location, called = path or table_path(base_dir, name, fmt), columns or {}
    schema = T.StructType([T.StructField(called.get(f.name, f.name), f.dataType, True) for f in SCHEMAS[name]])
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(header=True, multiLine=True, escape='"', enforceSchema=False, mode="FAILFAST").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        df = reader.csv(location)
    else:
        missing = set(schema.names) - set(spark.read.format(fmt).load(location).columns)
        if missing:
            raise ValueError(f"{location} has no column {', '.join(sorted(missing))}")
        df = reader.format(fmt).load(location)
    return df.toDF(*SCHEMAS[name].names) if called else df


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeats of a projection of an export that keeps the table's key.

    Rows that share a key are exact copies in these exports, so DISTINCT over
    the projected columns leaves one row per key. The rows are first dealt by the
    column that the next join takes, the account if it is there and else the order,
    so that the DISTINCT and that join need one shuffle between them. Neither
    column repeats often. Project first: columns below a DISTINCT can no longer
    be pruned.
    """
    if name in UNIQUE_TABLES:
        return df
    missing = [k for k in ROW_KEYS[name] if k not in df.columns]
    if missing:
        raise ValueError(f"{name}: the projection must keep the key columns {missing}")
    return df.repartition("customer_id" if "customer_id" in df.columns else ROW_KEYS[name][0]).distinct()


def one_row_per_key(df: DataFrame, name: str) -> DataFrame:
    """One row per key of a whole export whose columns are chosen later.

    ``dropDuplicates(key)`` keeps first() of the other columns, and Catalyst
    drops the ones no later step reads, so column pruning still reaches the
    scan; a DISTINCT over all columns would read every column.
    """
    if name in UNIQUE_TABLES:
        return df
    return df.dropDuplicates(list(ROW_KEYS[name]))


@dataclass
class Tables:
    """Lazily loaded raw exports of one folder; nothing is read until a plan runs.

    Attributes hold the exports as stored (repeats included). Analyses project
    and filter first, then call :func:`distinct_rows`, so filters reach the scan.

    ``paths`` gives the files of tables that aren't at ``<base_dir>/<table>.<fmt>``,
    and ``columns`` for each table the columns with other names in its file.
    """

    spark: SparkSession
    base_dir: str
    fmt: str = "parquet"
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)
    columns: dict[str, dict[str, str]] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.base_dir, name, self.fmt, self.paths.get(name), self.columns.get(name))

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """A bundle over in-memory frames (tests, or tables already registered)."""
        missing = {n: spark.createDataFrame([], SCHEMAS[n]) for n in TABLE_NAMES if n not in frames}
        return cls(spark, "", overrides={**missing, **frames})

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> "Tables":
        """The exports as tables of a catalog database."""
        return cls(spark, "", overrides={n: spark.table(f"{database}.{n}") for n in TABLE_NAMES})

    orders = property(lambda self: self.table("shop_orders"))
    customers = property(lambda self: self.table("shop_customers"))
    items = property(lambda self: self.table("shop_order_items"))
    products = property(lambda self: self.table("shop_products"))
    payments = property(lambda self: self.table("shop_payments"))
    reviews = property(lambda self: self.table("shop_reviews"))
    sellers = property(lambda self: self.table("shop_sellers"))
    category_names = property(lambda self: self.table("shop_category_names"))
