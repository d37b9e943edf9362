"""Recommended products against a search of the whole catalogue, and against best sellers on held-out months."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest

from ledgerlens.plans import recommendations as r
from ledgerlens.sources.tables import read_dim_products, read_fact_sales


def _tips(spark, bought, groups, k=10):
    table = spark.createDataFrame(bought, "customer_key long, product_key long")
    products = spark.createDataFrame(list(groups.items()), "product_key long, subcategory string")
    found = {}
    for row in r.recommend_products(table, products, k).orderBy("customer_key", "rank").collect():
        found.setdefault(row["customer_key"], []).append(row)
    return found


def test_equal_to_scoring_every_product(spark):
    """Customers and products are made up: most customers stay with one group, one has bought nearly everything."""
    rng = random.Random(3)
    groups = {p: f"g{p % 5}" if p % 7 else None for p in range(60)}
    bought = {(c, rng.choice([p for p in groups if p % 5 == c % 5 or rng.random() < 0.1])) for c in range(40) for _ in range(8)}
    bought |= {(100, p) for p in range(57)} | {(101, p) for p in range(60)}
    found = _tips(spark, sorted(bought), groups)

    buyers, total = Counter(p for _, p in bought), len(bought)
    per_group = Counter(groups[p] for _, p in bought)
    own, size = Counter((c, groups[p]) for c, p in bought), Counter(c for c, _ in bought)
    chance = sum(n * n for n in per_group.values()) / total**2
    same = sum(n * (n - 1) / (size[c] - 1) for (c, _), n in own.items() if size[c] > 1) / sum(n for n in size.values() if n > 1)
    loyalty = (same - chance) / (1 - chance)
    assert loyalty > 0.1
    for c in size:
        w = size[c] * loyalty / (size[c] * loyalty + 1 - loyalty)
        score = {p: buyers[p] / total * (1 - w + w * own[c, g] / size[c] * total / per_group[g]) for p, g in groups.items() if (c, p) not in bought}
        best = sorted(score.values(), reverse=True)[:10]
        rows = found.get(c, [])
        assert [row["rank"] for row in rows] == list(range(1, len(best) + 1))
        assert [row["score"] for row in rows] == pytest.approx(best)
        assert [score[row["product_key"]] for row in rows] == pytest.approx(best)
        assert len({row["product_key"] for row in rows}) == len(rows)
    assert len(found[100]) == 3 and 101 not in found


def test_products_far_down_the_lists(spark, monkeypatch):
    """The same with so short heads that most products are looked up by the shuffled join."""
    monkeypatch.setattr(r, "HEAD", 4)
    test_equal_to_scoring_every_product(spark)


def test_candidates_are_not_shuffled_one_by_one(spark):
    """Each customer has ten candidates for every group they know; only the best of all leave a task."""
    groups = {p: f"g{p % 20}" for p in range(1000)}
    table = spark.createDataFrame([(c, p) for c in range(5) for p in range(c, 100, 3)], "customer_key long, product_key long")
    found = r.recommend_products(table, spark.createDataFrame(list(groups.items()), "product_key long, subcategory string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 50
    assert "WindowGroupLimit" in plan and not [line for line in plan.splitlines() if "Join" in line and "customer_key" in line]


def test_nothing_bought_and_one_product(spark):
    assert _tips(spark, [], {1: "a"}) == {}
    assert _tips(spark, [(1, 1)], {1: "a"}) == {}
    assert [row["product_key"] for row in _tips(spark, [(1, 1)], {1: "a", 2: None})[1]] == [2]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_finds_more_than_best_sellers(spark, data_root, folder):
    sales, products = (read(spark, f"{data_root}/{folder}") for read in (read_fact_sales, read_dim_products))
    check = r.check_recommendations(sales, products, date(2025, 7, 1), date(2026, 1, 1)).first()
    assert check["new_purchases"] >= check["recommended"] >= check["best_sellers"]
    if folder == "sf0.01":
        assert check["recommended"] > check["best_sellers"] > 0, check
