"""Staged-sales validation, migration and quality reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from mensa.plans import quality
from mensa.plans.recipes import unit_cost_table
from mensa.session import new_output_path
from mensa.sources.tables import Tables
from tests.conftest import assert_same, duck


def test_validation_log_and_rules(spark, sf001):
    con = duck(sf001)
    assert_same(quality.staging_validation_log_job(spark, sf001), con.execute(quality.STAGING_VALIDATION_LOG_SQL).df(),
                ["batch_id"])
    assert_same(quality.sales_rule_check_job(spark, sf001), con.execute(quality.SALES_RULE_CHECK_SQL).df(),
                ["sales_detail_id"])
    assert_same(quality.batch_quality_report_job(spark, sf001), con.execute(quality.BATCH_QUALITY_REPORT_SQL).df(),
                ["batch_id"], rounded=("quality_score",))
    assert_same(quality.cross_source_coverage_job(spark, sf001), con.execute(quality.CROSS_SOURCE_COVERAGE_SQL).df(),
                ["product_code"])


def test_rules_on_odd_rows(spark, tiny):
    odd = tiny.replace("sf0.001", "odd")
    assert_same(quality.sales_rule_check_job(spark, odd), duck(odd).execute(quality.SALES_RULE_CHECK_SQL).df(),
                ["sales_detail_id"])


def test_migration_appends_each_batch_once(spark, sf001):
    t = Tables(spark, sf001)
    validated = quality.validate_staging(quality.staged(t.sales_detail), t.store, t.product, unit_cost_table(t))
    fact = new_output_path(spark, "sales_fact_test")
    first = quality.migrate_passed(validated, fact)
    assert first == validated.where(F.col("status") == "passed").count() > 0
    assert quality.migrate_passed(validated, fact) == 0
    assert spark.read.parquet(fact).count() == first
    failed = validated.where(F.col("status") == "failed")
    assert failed.where(F.size("errors") == 0).count() == 0
    assert validated.where((F.col("status") == "passed") & F.col("store_id").isNull()).count() == 0


def test_quality_score_weights(spark, sf001):
    row = quality.quality_score_job(spark, sf001).collect()[0]
    parts = [row.coverage_score, row.quantity_score, row.ingredient_score, row.unit_score,
             row.cross_validation_score]
    assert all(0 <= p <= 100 for p in parts)
    weighted = 0.20 * parts[0] + 0.25 * parts[1] + 0.20 * parts[2] + 0.15 * parts[3] + 0.20 * parts[4]
    assert abs(row.total_score - weighted) < 1e-3


def test_table_counts(spark, sf001):
    got = {r.table_name: (r.row_count, r.distinct_keys) for r in quality.table_counts_job(spark, sf001).collect()}
    con = duck(sf001)
    for name, (rows, keys) in got.items():
        first = con.execute(f"SELECT * FROM {name} LIMIT 0").description[0][0]
        assert (rows, keys) == con.execute(f"SELECT count(*), count(DISTINCT {first}) FROM {name}").fetchone()
