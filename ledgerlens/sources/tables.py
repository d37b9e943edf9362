"""The input tables: declared schemas, readers and column checks.

Every reader declares its schema instead of inferring it, so a malformed file fails at the
scan and a streaming read can start without listing the data first. Readers only
project; filters applied later by the analyses are pushed into the Parquet scan by
Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FACT_SALES = T.StructType([
    T.StructField("order_number", T.StringType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("shipping_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("sales_amount", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

DIM_CUSTOMERS = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_number", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("create_date", T.DateType()),
])

DIM_PRODUCTS = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_number", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("cost", T.LongType()),
    T.StructField("start_date", T.DateType()),
])

CUSTOMER_UPDATES = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthdate", T.DateType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS = {
    "fact_sales": FACT_SALES,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "customer_updates": CUSTOMER_UPDATES,
    "events": EVENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table below a folder holding ``<name>.parquet`` files or folders."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of these tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fact_sales")


def read_dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dim_customers")


def read_dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dim_products")


def read_customer_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_updates")


# Columns that may hold cents.
MONEY_COLUMNS = {"sales_amount", "price", "cost"}


class SchemaMismatch(ValueError):
    """An input lacks a required column or holds it with another type."""


def require_columns(df: DataFrame, required: dict[str, T.DataType], what: str) -> None:
    """Check that ``df`` has each required column with an acceptable type; extras are ignored.

    Integral columns accept any integral type, amounts of money decimals as well, and dates only
    ``date``, because the analyses' arithmetic and calendar functions depend on them.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, wanted in required.items():
        got = fields.get(name)
        if got is None:
            problems.append(f"missing column {name}")
        elif not (_compatible(got, wanted) or name in MONEY_COLUMNS and isinstance(got, T.DecimalType)):
            problems.append(f"column {name} is {got.simpleString()}, expected {wanted.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def check_stored_columns(spark: SparkSession, tables_dir: str, name: str, required: dict[str, T.DataType]) -> None:
    """Check the columns a table's files really have; reading with the declared schema fills in missing ones."""
    require_columns(spark.read.parquet(table_path(tables_dir, name)), required, name)


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _compatible(got: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, _INTEGRAL):
        return isinstance(got, _INTEGRAL)
    if isinstance(wanted, (T.TimestampNTZType, T.TimestampType)):
        return isinstance(got, (T.TimestampNTZType, T.TimestampType))
    return type(got) is type(wanted)


def columns_of(schema: T.StructType, *names: str) -> dict[str, T.DataType]:
    """The named fields of a declared schema, for ``require_columns``."""
    by_name = {f.name: f.dataType for f in schema.fields}
    return {n: by_name[n] for n in names}
