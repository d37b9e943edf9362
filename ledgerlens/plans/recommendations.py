"""Products that customers are likely to buy next, learned from what everybody bought.

A product's chance is its share of all purchases, raised for customers who buy much from its
group. How far a customer's own mix counts is estimated from the data: if two purchases of one customer
fall into the same group no more often than any two purchases, best sellers are the best guess.

Nobody is compared with the whole catalogue. Products are ranked once overall and once within each group,
and a customer's next ones are found in the gaps between the ranks of those already bought. Nearly all of these
are high up in a list, so the heads of the lists go to every task, and only the best finds are shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.materialize import materialize, stored
from ledgerlens.operators.ranking import rank_with_running_sum, row_total, top_k_per_group

#: The list that ranks all products; the others rank one group each.
EVERYTHING = -1
#: Places of each list that every task knows; products further down are looked up by a shuffled join.
HEAD = 500


def first_purchases(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``customer_key``, ``product_key`` and the first dated purchase, ``first_date`` (null if none is dated)."""
    known = products.select("product_key").distinct()
    return (sales.where(F.col("customer_key").isNotNull()).join(known, "product_key", "left_semi")
            .groupBy("customer_key", "product_key").agg(F.min("order_date").alias("first_date")))


def recommend_products(bought: DataFrame, products: DataFrame, k: int = 10, group: str = "subcategory") -> DataFrame:
    """The ``k`` likeliest new products of each customer, or all that are left if these are fewer.

    ``bought`` has one row per ``customer_key`` and ``product_key``, all of them in ``products``. Returns
    ``customer_key``, ``rank`` (from 1, the best first), ``product_key`` and ``score``, the estimated share
    of the customer's next purchases that goes to the product. Equal scores are ordered by key.
    """
    groups = products.groupBy("product_key").agg(F.xxhash64(F.coalesce(F.min(group), F.lit(""))).bitwiseAND(F.lit((1 << 62) - 1)).alias("group"))
    catalogue = materialize(groups.join(bought.groupBy("product_key").agg(F.count("*").alias("buyers")), "product_key", "left").fillna(0, ["buyers"]))
    shares = catalogue.groupBy("group").agg(F.sum("buyers").alias("group_buyers"), F.count("*").alias("length"))

    order = [F.desc("buyers"), F.asc("product_key")]
    ranked = materialize(rank_with_running_sum(catalogue, order, None, rank_col="overall")
                         .withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy(*order)).cast("bigint"))
                         .select("product_key", "buyers", "group", "place", "overall"))
    lists = ranked.select(F.col("group").alias("list"), "place", "product_key", "buyers").unionByName(
        ranked.select(F.lit(EVERYTHING).cast("bigint").alias("list"), F.col("overall").alias("place"), "product_key", "buyers"))
    heads = lists.where(F.col("place") <= HEAD)

    # each purchase stands in two lists, with the purchase before it in either
    whole, grouped = Window.partitionBy("customer_key"), Window.partitionBy("customer_key", "group")
    up = lambda window, place: (F.row_number().over(window.orderBy(place)) - 1, F.coalesce(F.lag(place).over(window.orderBy(place)), F.lit(0)))
    (before, previous), (before_all, previous_all) = up(grouped, "place"), up(whole, "overall")
    baskets = stored(
        bought.select("customer_key", "product_key").join(ranked.drop("buyers"), "product_key").repartition("customer_key").select(
            "customer_key", "group", "place", "overall", F.count("*").over(grouped).alias("own"), F.count("*").over(whole).alias("all_own"),
            before.alias("before"), previous.alias("previous"), before_all.alias("before_all"), previous_all.alias("previous_all")), "baskets")
    loyalty, total = _loyalty(baskets.where("before = 0"), shares)

    # the customer's own mix counts the more, the more they bought
    weight = F.col("all_own") * loyalty / (F.col("all_own") * loyalty + (1 - loyalty))
    in_group = baskets.join(F.broadcast(shares), "group").select(
        "customer_key", "all_own", F.col("group").alias("list"), "place", "before", "previous", F.col("own").alias("n"), "length",
        ((1 - weight) + weight * F.col("own") / F.col("all_own") * total / F.col("group_buyers")).alias("factor"))
    overall = baskets.select(
        "customer_key", "all_own", F.lit(EVERYTHING).cast("bigint").alias("list"), F.col("overall").alias("place"), F.col("before_all").alias("before"),
        F.col("previous_all").alias("previous"), F.col("all_own").alias("n"), row_total(catalogue).alias("length"), (1 - weight).alias("factor"))

    # ``before`` products up to a gap are bought, so the k-th new one lies at k + before, unless there are more gaps
    gap = lambda start, end: F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<bigint>"))
    above = gap(F.col("previous") + 1, F.least(F.col("place") - 1, F.col("before") + k))
    below = F.when(F.col("before") + 1 == F.col("n"), gap(F.col("place") + 1, F.least("length", F.col("n") + k))).otherwise(F.array().cast("array<bigint>"))
    marks = in_group.unionByName(overall)
    free = lambda some: some.select("customer_key", "all_own", "list", "factor", F.explode(F.concat(above, below)).alias("place"))
    near = free(marks).where(F.col("place") <= HEAD).join(F.broadcast(heads), ["list", "place"])
    far = free(marks.where(F.col("before") + 1 + k > HEAD)).where(F.col("place") > HEAD).join(lists, ["list", "place"])

    # among the first k + all_own products of all, k are new to the customer: what scores less than the last of them is out
    least = heads.where(F.col("list") == EVERYTHING).select((F.col("place") - k).alias("all_own"), F.col("buyers").alias("least"))
    score = lambda factor, buyers: factor * F.col(buyers) / total
    scored = (near.unionByName(far).join(F.broadcast(least), "all_own", "left")
              .select("customer_key", "product_key", score(F.col("factor"), "buyers").alias("score"), score(1 - weight, "least").alias("least"))
              .where(F.col("least").isNull() | (F.col("score") >= F.col("least"))).drop("least"))
    # a product stands in two lists at most
    first = [F.desc("score"), F.asc("product_key")]
    best = top_k_per_group(scored, ["customer_key"], first, 2 * k).groupBy("customer_key", "product_key").agg(F.max("score").alias("score"))
    return (top_k_per_group(best, ["customer_key"], first, k)
            .select("customer_key", F.col("rank").cast("int").alias("rank"), "product_key", "score"))


def _loyalty(mix: DataFrame, shares: DataFrame) -> tuple[float, float]:
    """How much customers stick to their groups, from 0 (not at all) to below 1 (always), and all purchases.

    It compares how often two purchases of a customer share a group with how often any two do. Each
    customer has the weight of their purchases, so that one who bought everything doesn't decide it.
    """
    total, squares = shares.agg(F.sum("group_buyers"), F.sum(F.col("group_buyers").cast("double") * F.col("group_buyers"))).first()
    pairs = F.col("own") * (F.col("own") - 1) / (F.col("all_own") - 1)
    same, bought = mix.where("all_own > 1").agg(F.sum(pairs), F.sum("own")).first()
    if not bought:
        return 0.0, float(total or 1)
    chance = squares / total**2
    return min(max((same / bought - chance) / (1 - chance), 0.0), 0.99) if chance < 1 else 0.0, float(total)


def check_recommendations(sales: DataFrame, products: DataFrame, start: date, end: date, k: int = 10) -> DataFrame:
    """How recommendations made on day ``start`` did until ``end`` (see ``check_purchases``)."""
    return check_purchases(stored(first_purchases(sales, products), "first-purchases"), products, start, end, k)


def check_purchases(bought: DataFrame, products: DataFrame, start: date, end: date, k: int = 10) -> DataFrame:
    """How recommendations made on day ``start`` did until ``end``, from the rows of ``first_purchases``: one row of counts.

    ``new_purchases`` are products that known customers first bought in that time, ``recommended`` those of them that
    had been recommended to the customer, and ``best_sellers`` those among the ``k`` products with most buyers.
    """
    before = bought.where(F.col("first_date").isNull() | (F.col("first_date") < F.lit(start)))
    later = (bought.where((F.col("first_date") >= F.lit(start)) & (F.col("first_date") < F.lit(end)))
             .join(before.select("customer_key").distinct(), "customer_key", "left_semi"))
    top = before.groupBy("product_key").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "product_key").limit(k)
    tips = recommend_products(before, products, k).select("customer_key", "product_key", F.lit(1).alias("tip"))
    return (later.join(tips, ["customer_key", "product_key"], "left").join(F.broadcast(top.select("product_key", F.lit(1).alias("top"))), "product_key", "left")
            .agg(F.count("*").alias("new_purchases"), F.count("tip").alias("recommended"), F.count("top").alias("best_sellers")))
