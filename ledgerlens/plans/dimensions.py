"""Maintaining the customer dimension from its change feed.

Feed rows are cleaned (operation trimmed and lower-cased, unknown operations dropped, exact
repeats removed) and collapsed to one change per key and instant. The winning change of a
key is found with a single grouped ``max`` over an ordered struct (instant, is-delete,
attributes), which Spark evaluates with partial aggregation; no per-key sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ["first_name", "last_name", "country", "marital_status", "gender", "birthdate"]
OPERATIONS = ("insert", "update", "delete")


def clean_feed(updates: DataFrame) -> DataFrame:
    """Feed rows with a normalised ``op`` among insert, update and delete, exact repeats once."""
    op = F.lower(F.regexp_replace(F.col("op"), r"(?U)^\s+|\s+$", ""))
    return (updates.withColumn("op", op)
            .where(F.col("op").isin(*OPERATIONS))
            .dropDuplicates())


def _rank(prefix: list) -> F.Column:
    # Struct fields compare left to right; null fields sort lowest and strings compare by
    # code point, which is the tie-break order the merge rules ask for.
    return F.struct(*prefix, F.col("op") == "delete", *[F.col(a) for a in ATTRIBUTES], F.col("op"))


def upsert_customers(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """The dimension after applying the feed: each key shows its latest state.

    The latest change per key wins (a delete wins a tie, else the greatest attributes). A
    winning delete removes the key; an insert or update sets the six attributes, keeping
    the dimension's id, number and creation date. A key new to the dimension gets null id
    and number and the date of its earliest insert or update as creation date.
    """
    feed = clean_feed(updates)
    winners = (feed.groupBy("customer_key")
               .agg(F.max(_rank([F.col("changed_at")])).alias("w"),
                    F.min(F.when(F.col("op") != "delete", F.col("changed_at"))).alias("first_upsert")))
    w = winners.select("customer_key", "first_upsert", "w.op", *[F.col(f"w.{a}").alias(a) for a in ATTRIBUTES])
    dim = customers.alias("d")
    merged = dim.join(w.alias("u"), F.col("d.customer_key") == F.col("u.customer_key"), "full_outer")
    changed = F.col("u.customer_key").isNotNull()
    key = F.coalesce(F.col("d.customer_key"), F.col("u.customer_key"))
    out = merged.where(~changed | (F.col("u.op") != "delete")).select(
        key.alias("customer_key"),
        F.col("d.customer_id").alias("customer_id"),
        F.col("d.customer_number").alias("customer_number"),
        *[F.when(changed, F.col(f"u.{a}")).otherwise(F.col(f"d.{a}")).alias(a) for a in ATTRIBUTES],
        F.when(F.col("d.customer_key").isNotNull(), F.col("d.create_date"))
        .otherwise(F.to_date(F.col("u.first_upsert"))).alias("create_date"))
    return out.orderBy("customer_key")


def customer_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Versioned history of each customer with validity intervals.

    The dimension row (if any) is the first version, valid from an unknown start. Each
    insert or update opens a version; a delete closes the open one without opening another.
    A version is valid until the key's next change.
    """
    feed = clean_feed(updates)
    changes = (feed.groupBy("customer_key", "changed_at")
               .agg(F.max(_rank([])).alias("w"))
               .select("customer_key", F.col("changed_at").alias("valid_from"), "w.op",
                       *[F.col(f"w.{a}").alias(a) for a in ATTRIBUTES]))
    base = customers.select("customer_key", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                            F.lit("base").alias("op"), *ATTRIBUTES)
    events = base.unionByName(changes)
    nxt = F.lead("valid_from").over(Window.partitionBy("customer_key").orderBy(F.col("valid_from").asc_nulls_first()))
    return (events.withColumn("valid_to", nxt)
            .where(F.col("op") != "delete")
            .select("customer_key", *ATTRIBUTES, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"))
            .orderBy("customer_key", F.col("valid_from").asc_nulls_first()))


def with_customer_at_order(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Order lines with the country, status, gender and birthdate their customer had at the start of the order day.

    ``history`` is the output of ``customer_history``. Versions of a customer don't overlap, so each
    line stays one row; without a version in force ``known_customer`` is false.
    """
    names = ["country", "marital_status", "gender", "birthdate"]
    version = history.select(F.col("customer_key").alias("__key"), "valid_from", "valid_to", *names)
    day = F.col("order_date").cast("timestamp_ntz")
    in_force = ((F.col("valid_from").isNull() | (F.col("valid_from") <= day))
                & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    joined = sales.join(version, (F.col("customer_key") == F.col("__key")) & day.isNotNull() & in_force, "left")
    return joined.select(*sales.columns, *names, F.col("__key").isNotNull().alias("known_customer"))


def clean_catalogue(products: DataFrame, columns: tuple[str, ...] = ("product_name", "category", "subcategory")) -> DataFrame:
    """``products`` with one spelling for values that differ only in case or white space.

    White space is trimmed and runs of it become one space; nothing left counts as null. Of the
    spellings of one value the most frequent wins, then the smallest. ``changed`` marks rows in
    which any of ``columns`` differs from the input.
    """
    out = products
    for name in columns:
        tidy = F.trim(F.regexp_replace(F.col(name), r"(?U)\s+", " "))
        out = out.withColumn(f"__{name}", F.when(tidy != "", tidy)).withColumn("__value", F.lower(f"__{name}"))
        spellings = out.where(F.col("__value").isNotNull()).groupBy("__value", F.col(f"__{name}").alias("spelling")).agg(F.count("*").alias("n"))
        best = spellings.groupBy("__value").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("__best"))
        out = out.join(best, "__value", "left").withColumn(f"__{name}", F.col("__best")).drop("__value", "__best")
    changed = F.lit(False)
    for name in columns:
        changed |= ~F.col(name).eqNullSafe(F.col(f"__{name}"))
    return out.select(*(F.col(f"__{name}").alias(name) if name in columns else F.col(name) for name in products.columns),
                      changed.alias("changed"))


# ---------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the same results over views named after the input tables, written
# with per-key row numbering instead of struct maxima (DuckDB dialect).

_FEED_SQL = """
u AS (
  SELECT DISTINCT customer_key, changed_at, lower(trim(op)) AS op,
         first_name, last_name, country, marital_status, gender, birthdate
  FROM customer_updates WHERE lower(trim(op)) IN ('insert', 'update', 'delete'))"""

_TIE_ORDER = ("(op = 'delete') DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, "
              "country DESC NULLS LAST, marital_status DESC NULLS LAST, gender DESC NULLS LAST, "
              "birthdate DESC NULLS LAST")

CUSTOMER_DIM_UPSERT_SQL = f"""
WITH {_FEED_SQL},
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY changed_at DESC, {_TIE_ORDER}) AS rn FROM u)
  WHERE rn = 1),
fu AS (SELECT customer_key, min(changed_at) AS first_upsert FROM u WHERE op <> 'delete' GROUP BY 1)
SELECT coalesce(d.customer_key, w.customer_key) AS customer_key, d.customer_id, d.customer_number,
{"".join(f"       CASE WHEN w.customer_key IS NOT NULL THEN w.{a} ELSE d.{a} END AS {a},{chr(10)}" for a in ATTRIBUTES)}
       CASE WHEN d.customer_key IS NOT NULL THEN d.create_date ELSE CAST(fu.first_upsert AS DATE) END AS create_date
FROM dim_customers d FULL OUTER JOIN w ON d.customer_key = w.customer_key
LEFT JOIN fu ON fu.customer_key = w.customer_key
WHERE w.customer_key IS NULL OR w.op <> 'delete'
ORDER BY 1
"""

CUSTOMER_DIM_HISTORY_SQL = f"""
WITH {_FEED_SQL},
c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_key, changed_at ORDER BY {_TIE_ORDER}) AS rn FROM u)
  WHERE rn = 1),
e AS (
  SELECT customer_key, NULL::TIMESTAMP AS valid_from, 'base' AS op, {", ".join(ATTRIBUTES)} FROM dim_customers
  UNION ALL
  SELECT customer_key, changed_at, op, {", ".join(ATTRIBUTES)} FROM c),
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_key ORDER BY valid_from NULLS FIRST) AS valid_to FROM e)
SELECT customer_key, {", ".join(ATTRIBUTES)}, valid_from, valid_to, valid_to IS NULL AS is_current
FROM v WHERE op <> 'delete' ORDER BY customer_key, valid_from NULLS FIRST
"""

SALES_WITH_CUSTOMER_AT_ORDER_SQL = f"""
WITH h AS ({CUSTOMER_DIM_HISTORY_SQL})
SELECT f.*, h.country, h.marital_status, h.gender, h.birthdate, h.customer_key IS NOT NULL AS known_customer
FROM fact_sales f LEFT JOIN h ON h.customer_key = f.customer_key AND f.order_date IS NOT NULL
  AND coalesce(h.valid_from <= f.order_date::TIMESTAMP, true) AND coalesce(h.valid_to > f.order_date::TIMESTAMP, true)
"""


def _cleaned_sql(name: str) -> str:
    space = r"[\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
    return f"""
{name}_tidy AS (SELECT product_key, nullif(trim(regexp_replace({name}, '{space}', ' ', 'g')), '') AS v FROM dim_products),
{name}_best AS (
  SELECT lower(v) AS value, v AS spelling FROM {name}_tidy WHERE v IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY lower(v) ORDER BY count(*) DESC, v) = 1),
{name}_clean AS (SELECT t.product_key, b.spelling AS {name} FROM {name}_tidy t LEFT JOIN {name}_best b ON b.value = lower(t.v))"""


CLEAN_CATALOGUE_SQL = f"""
WITH {", ".join(_cleaned_sql(name) for name in ("product_name", "category", "subcategory"))}
SELECT p.product_key, p.product_id, p.product_number, n.product_name, c.category, s.subcategory, p.product_line, p.cost,
       p.start_date, (p.product_name, p.category, p.subcategory) IS DISTINCT FROM (n.product_name, c.category, s.subcategory) AS changed
FROM dim_products p JOIN product_name_clean n USING (product_key) JOIN category_clean c USING (product_key)
JOIN subcategory_clean s USING (product_key)
"""
