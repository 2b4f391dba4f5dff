"""Purchase-price merge, derivation and comparisons against SQL oracles."""

from __future__ import annotations

from pyspark.sql import functions as F

from mensa.functions import rules as R
from mensa.plans import prices
from mensa.sources.tables import Tables
from tests.conftest import assert_same, duck


def test_category_threshold(spark, sf001):
    assert_same(prices.category_threshold_job(spark, sf001), duck(sf001).execute(prices.CATEGORY_THRESHOLD_SQL).df(),
                ["category_id"])


def test_purchase_price_derive(spark, sf001):
    assert_same(prices.purchase_price_derive_job(spark, sf001),
                duck(sf001).execute(prices.PURCHASE_PRICE_DERIVE_SQL).df(), ["price_id"],
                rounded=("variance_rate",))


def test_latest_and_cross_store(spark, sf001):
    con = duck(sf001)
    assert_same(prices.latest_price_job(spark, sf001), con.execute(prices.LATEST_PRICE_SQL).df(),
                ["store_id", "sku_id"], rounded=("variance_rate",))
    assert_same(prices.price_vs_stores_job(spark, sf001), con.execute(prices.PRICE_VS_STORES_SQL).df(),
                ["store_id", "sku_id"], rounded=("dispersion_rate", "diff_from_avg_rate"))
    assert_same(prices.price_history_change_job(spark, sf001), con.execute(prices.PRICE_HISTORY_CHANGE_SQL).df(),
                ["store_id", "sku_id", "price_date"], rounded=("change_rate",))
    assert_same(prices.store_price_health_job(spark, sf001), con.execute(prices.STORE_PRICE_HEALTH_SQL).df(),
                ["store_id"], rounded=("anomaly_rate", "avg_variance_rate"))


def test_odd_tables_derive(spark, tiny):
    odd = tiny.replace("sf0.001", "odd")
    assert_same(prices.purchase_price_derive_job(spark, odd), duck(odd).execute(prices.PURCHASE_PRICE_DERIVE_SQL).df(),
                ["price_id"], rounded=("variance_rate",))


def test_merge_is_idempotent_in_any_split(spark, sf001):
    raw = Tables(spark, sf001).store_purchase_price
    once = prices.merge_prices(raw)
    first, second = raw.where(F.col("price_id") % 2 == 0), raw.where(F.col("price_id") % 2 == 1)
    split = prices.merge_prices(second, prices.merge_prices(first))
    again = prices.merge_prices(raw, once)
    for other in (split, again):
        assert once.exceptAll(other).count() == 0 and other.exceptAll(once).count() == 0


def test_variance_level_bands(spark):
    # warning 10/-10, critical 20/-20; a golden rate of +114.29 is critical at any seeded limit
    rows = spark.createDataFrame([(114.29,), (20.0,), (15.0,), (7.0,), (0.0,), (-7.0,), (-12.0,), (-20.0,), (None,)],
                                 "rate double")
    lv = R.variance_level(F.col("rate"), F.lit(10), F.lit(20), F.lit(-10), F.lit(-20))
    got = [r.lv for r in rows.select(lv.alias("lv")).collect()]
    assert got == ["critical", "critical", "high", "medium", "normal", "medium_low", "low", "critical_low", None]
    missing = R.variance_level(F.col("rate"), F.lit(None), F.lit(None), F.lit(None), F.lit(None))
    assert [r.lv for r in rows.select(missing.alias("lv")).collect()][:3] == ["medium", "medium", "medium"]


def test_default_sku_fill_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    new = prices.default_sku_fill(t.product, t.product_sku)
    assert new.count() > 0
    appended = t.product_sku.unionByName(new.select(
        F.lit(None).cast("bigint").alias("sku_id"), "product_id", "sku_code", "sku_name",
        F.lit("default").alias("package_spec"), "base_unit_quantity", F.lit("").alias("brand_name"),
        "is_default", "is_active", F.lit(None).cast("decimal(10,4)").alias("reference_price")))
    assert prices.default_sku_fill(t.product, appended).count() == 0
