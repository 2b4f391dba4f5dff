"""Purchasing jobs against reference SQL and rows worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mensa.operators.scan import carry_forward
from mensa.plans import purchasing as P
from mensa.session import new_output_path
from mensa.sources.tables import Tables
from tests.conftest import assert_same, data_root, duck

CASES = [
    (P.issue_valuation_job, P.ISSUE_VALUATION_SQL, ["transaction_id"]),
    (P.issue_last_cost_job, P.ISSUE_LAST_COST_SQL, ["transaction_id"]),
    (P.threshold_refresh_job, P.THRESHOLD_REFRESH_SQL, ["price_id"]),
    (P.purchase_plan_job, P.PURCHASE_PLAN_SQL, ["store_id", "ingredient_id"]),
    (P.menu_price_impact_job, P.MENU_PRICE_IMPACT_SQL, ["product_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_equals_reference_sql(spark, folder, job, sql, keys):
    root = f"{data_root()}/{folder}"
    expected = duck(root).execute(sql).df()
    assert len(expected) > 0
    # Prices per gram are rounded to six places, where the engines part at an exact half.
    assert_same(job(spark, root), expected, keys, rounded=("issue_value", "purchase_cost", "margin_before", "margin_after"))


def test_carried_values_cross_blocks(spark):
    # One busy key over ten blocks, values only in the first and fourth; the plan deals rows by key and block.
    rows = spark.range(1000).select(F.lit(None).cast("int").alias("k"), "id", F.when(F.col("id").isin(5, 350), F.col("id")).alias("v"))
    carried = carry_forward(rows, ["k"], ["id"], ["v"], F.floor(F.col("id") / 100))
    got = {r.id: r.v for r in carried.collect()}
    assert got == {i: None if i < 5 else 5 if i < 350 else 350 for i in range(1000)}
    assert "hashpartitioning(k#" in carried._jdf.queryExecution().executedPlan().toString()


def test_the_same_limits_change_nothing_twice(spark, tiny):
    levels = P.VarianceLevels(Tables(spark, tiny), new_output_path(spark, "levels"))
    changes = spark.createDataFrame([(6, 10, 15, -5, -10)], "category_id bigint, " + ", ".join(f"{c} int" for c in P.LIMIT_COLUMNS))
    before = spark.read.parquet(levels.level_path).count()
    assert levels.apply(changes).count() > 0
    assert levels.apply(changes).count() == 0
    stored = spark.read.parquet(levels.level_path)
    limits = spark.read.parquet(levels.threshold_path)
    assert stored.count() == before and limits.where("category_id = 6").count() == 1
    assert limits.where("category_id is null or category_id <> 6").count() == Tables(spark, tiny).price_threshold.where("category_id is null or category_id <> 6").count()
