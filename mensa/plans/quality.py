"""Staged ingest of daily sales sheets: check rules, validation rounds,
migration into the sales fact, and data-quality reports.

Rules are column expressions evaluated on every staged row in one pass; a
row's violations are an array of rule names in rule order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mensa.functions import rules as R
from mensa.operators.dedup import distinct_by, insert_if_absent
from mensa.plans.recipes import current_recipe_version, recipe_headers, recipe_lines, unit_cost_table
from mensa.session import exists, new_output_path, table_path
from mensa.sources.tables import ALL_TABLES, Tables


# Columns that each check of a staged row reads.
EXTRACT_COLUMNS = ("sales_detail_id", "batch_id", "sales_date", "sales_quantity")
RULE_COLUMNS = (*EXTRACT_COLUMNS, "presales_amount", "product_discount", "product_revenue")
REFERENCE_COLUMNS = (*RULE_COLUMNS, "store_code", "product_code")
MIGRATED_COLUMNS = (*REFERENCE_COLUMNS, "product_name", "is_refunded")


def staged(sales_detail: DataFrame, columns: tuple[str, ...] = MIGRATED_COLUMNS) -> DataFrame:
    """Distinct staged rows; only ``columns`` travel through the shuffle."""
    return distinct_by(sales_detail.select(*columns), "sales_detail_id")


def _all_set(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def sales_rules() -> tuple[tuple[str, Column], ...]:
    """Business check rules on a staged sales row, in report order."""
    return (
    ("missing_date", F.col("sales_date").isNull()),
    ("bad_quantity", F.coalesce(F.col("sales_quantity") <= 0, F.lit(True))),
    ("missing_amount", F.col("presales_amount").isNull() | F.col("product_revenue").isNull()),
    ("revenue_above_presales", F.coalesce(F.col("product_revenue") > F.col("presales_amount"), F.lit(False))),
    ("negative_discount", F.coalesce(F.col("product_discount") < 0, F.lit(False))),
    ("discount_mismatch", _all_set("presales_amount", "product_discount", "product_revenue")
     & (F.col("presales_amount") - F.col("product_discount") != F.col("product_revenue"))),
    )


def violations(rules: tuple[tuple[str, Column], ...]) -> Column:
    """Array of the names of broken rules, in rule order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def sales_rule_check(rows: DataFrame) -> DataFrame:
    checked = rows.withColumn("violations", violations(sales_rules()))
    return checked.where(F.size("violations") > 0).select(
        "sales_detail_id", "batch_id", "violations", F.size("violations").cast("int").alias("violation_count"))


def _reference_flags(rows: DataFrame, store: DataFrame, product: DataFrame) -> DataFrame:
    stores = store.select("store_code", "store_id").dropDuplicates(["store_code"])
    products = product.select("product_code", "product_id").dropDuplicates(["product_code"])
    return rows.join(stores, "store_code", "left").join(products, "product_code", "left")


def batch_quality_report(rows: DataFrame, store: DataFrame, product: DataFrame) -> DataFrame:
    rules = sales_rules() + (("unknown_store", F.col("store_id").isNull()),
                           ("unknown_product", F.col("product_id").isNull()))
    flagged = _reference_flags(rows, store, product)
    agg = flagged.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.count_if(~F.exists(F.array(*[c for _, c in rules]), lambda x: x)).cast("bigint").alias("clean_records"),
        *[F.count_if(cond).cast("bigint").alias(name) for name, cond in rules])
    score = R.pct(F.col("clean_records"), F.col("total_records"))
    return agg.withColumn("quality_score", score).withColumn(
        "grade", F.when(F.col("quality_score") >= 95, "A").when(F.col("quality_score") >= 85, "B")
        .when(F.col("quality_score") >= 70, "C").otherwise("D"))


def extract_passes() -> Column:
    return F.col("sales_date").isNotNull() & F.coalesce(F.col("sales_quantity") > 0, F.lit(False))


def validation_log(rows: DataFrame) -> DataFrame:
    """Extract round per batch: rows with a date and a positive quantity pass."""
    agg = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.count_if(extract_passes()).cast("bigint").alias("passed_records"))
    failed = F.col("total_records") - F.col("passed_records")
    return agg.select("batch_id", F.lit(1).cast("int").alias("validation_round"),
                      F.lit("extract").alias("round_name"), "total_records", "passed_records",
                      failed.cast("bigint").alias("failed_records"),
                      F.when(failed == 0, "passed").otherwise("failed").alias("round_status"))


def migrate_checks() -> tuple[tuple[str, Column], ...]:
    """Checks a staged row must pass to move into the sales fact, in order."""
    return (
    ("missing_date", F.col("sales_date").isNull()),
    ("bad_quantity", ~F.coalesce(F.col("sales_quantity") > 0, F.lit(False))),
    ("unknown_store", F.col("store_id").isNull()),
    ("unknown_product", F.col("product_id").isNull()),
    )


def validate_staging(rows: DataFrame, store: DataFrame, product: DataFrame, unit_cost: DataFrame) -> DataFrame:
    """Status and errors of each staged row, with resolved ids and cost for
    passing rows."""
    flagged = _reference_flags(rows, store, product).join(
        unit_cost.select("product_id", "unit_cost"), "product_id", "left")
    flagged = flagged.withColumn("errors", violations(migrate_checks()))
    passed = F.size("errors") == 0
    cost = R.line_cost(F.col("sales_quantity"), F.coalesce(F.col("unit_cost"), F.lit(0.0)))
    return flagged.select(
        "sales_detail_id", "batch_id", F.when(passed, "passed").otherwise("failed").alias("status"),
        "errors", F.when(passed, F.col("store_id")).alias("store_id"),
        F.when(passed, F.col("product_id")).alias("product_id"), "sales_date",
        F.when(passed, cost).cast("decimal(20,2)").alias("theoretical_cost"),
        "product_name", "sales_quantity", "presales_amount", "product_discount", "product_revenue",
        "is_refunded")


def migrate_passed(validated: DataFrame, fact_path: str) -> int:
    """Append passing rows that are not yet in the fact table, also rows that
    reach a known batch later.  Returns the number of rows appended."""
    spark = validated.sparkSession
    rows = validated.where(F.col("status") == "passed").drop("status", "errors")
    if exists(spark, fact_path):
        rows = insert_if_absent(spark.read.parquet(fact_path), rows, "sales_detail_id")
    path = new_output_path(spark, "sales_fact_batch")
    rows.write.mode("error").parquet(path)
    staged_rows = spark.read.parquet(path)
    n = staged_rows.count()
    if n:
        staged_rows.write.mode("append").parquet(fact_path)
    return n


def quality_score(recipe_line: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Five-part weighted quality score of the recipe cards, with grade.

    coverage: current recipes that have lines; quantity: lines with a
    positive quantity; ingredient: lines naming an ingredient; unit: lines in
    a standard unit (g, kg, jin, ml, l, piece); cross_validation: lines whose
    price is given on the card.  Default weights 0.20 / 0.25 / 0.20 / 0.15 / 0.20.
    """
    w = weights or {"coverage": 0.20, "quantity": 0.25, "ingredient": 0.20, "unit": 0.15,
                    "cross_validation": 0.20}
    heads = recipe_headers(recipe_line).where(F.coalesce("is_current", F.lit(False)))
    lines = recipe_lines(recipe_line).join(heads.select("recipe_id"), "recipe_id")
    with_lines = lines.select("recipe_id").distinct()
    cov = heads.join(with_lines.withColumn("_has", F.lit(1)), "recipe_id", "left").agg(
        R.pct(F.count("_has"), F.count(F.lit(1)), None).alias("coverage_score"))
    sub = lines.agg(
        R.pct(F.count_if(F.col("quantity") > 0), F.count(F.lit(1)), None).alias("quantity_score"),
        R.pct(F.count("ingredient_id"), F.count(F.lit(1)), None).alias("ingredient_score"),
        R.pct(F.count_if(F.col("unit_code").isin("g", "kg", "jin", "ml", "l", "piece")), F.count(F.lit(1)), None)
        .alias("unit_score"),
        R.pct(F.count("unit_price"), F.count(F.lit(1)), None).alias("cross_validation_score"))
    scores = ["coverage_score", "quantity_score", "ingredient_score", "unit_score", "cross_validation_score"]
    both = cov.unionByName(sub, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in scores])
    total = (F.col("coverage_score") * w["coverage"] + F.col("quantity_score") * w["quantity"]
             + F.col("ingredient_score") * w["ingredient"] + F.col("unit_score") * w["unit"]
             + F.col("cross_validation_score") * w["cross_validation"])
    out = both.withColumn("total_score", F.round(total, 4))
    return out.withColumn("grade", F.when(F.col("total_score") >= 90, "A").when(F.col("total_score") >= 80, "B")
                          .when(F.col("total_score") >= 70, "C").when(F.col("total_score") >= 60, "D")
                          .otherwise("F"))


def cross_source_coverage(items: DataFrame, sales_detail: DataFrame) -> DataFrame:
    code = F.upper(F.trim(F.col("product_code")))
    pos = (distinct_by(items.select("order_item_id", "product_code"), "order_item_id")
           .groupBy(code.alias("product_code")).agg(F.count(F.lit(1)).alias("pos_lines")))
    sheets = (distinct_by(sales_detail.select("sales_detail_id", "product_code"), "sales_detail_id")
              .groupBy(code.alias("product_code")).agg(F.count(F.lit(1)).alias("sheet_rows")))
    both = pos.join(sheets, "product_code", "full_outer")
    in_pos, in_sheets = F.col("pos_lines").isNotNull(), F.col("sheet_rows").isNotNull()
    return both.where(F.col("product_code").isNotNull()).select(
        "product_code", in_pos.alias("in_pos"), in_sheets.alias("in_sheets"),
        F.when(in_pos & in_sheets, "both").when(in_pos, "pos_only").otherwise("sheet_only").alias("coverage"),
        F.coalesce("pos_lines", F.lit(0)).cast("bigint").alias("pos_lines"),
        F.coalesce("sheet_rows", F.lit(0)).cast("bigint").alias("sheet_rows"))


def validate_structure(source: DataFrame, target: DataFrame, group_cols: list[str], item: str) -> DataFrame:
    """Item lists of each group in a source and a target, compared: one row
    per (group, item) with status both, missing (in the source only) or
    extra (in the target only).  Long rows rather than per-group arrays, so
    no group is ever gathered into one value."""
    keys = [*group_cols, item]
    a = source.select(*keys).distinct().withColumn("_in_source", F.lit(True))
    b = target.select(*keys).distinct().withColumn("_in_target", F.lit(True))
    both = a.join(b, keys, "full_outer")
    status = (F.when(F.col("_in_source").isNotNull() & F.col("_in_target").isNotNull(), "both")
              .when(F.col("_in_source").isNotNull(), "missing").otherwise("extra"))
    return both.select(*keys, status.alias("status"))


def structure_summary(structure: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: items in the source, in the target, missing and extra."""
    st = F.col("status")
    return structure.groupBy(*group_cols).agg(
        F.count_if(st != "extra").cast("bigint").alias("source_items"),
        F.count_if(st != "missing").cast("bigint").alias("target_items"),
        F.count_if(st == "missing").cast("bigint").alias("missing_items"),
        F.count_if(st == "extra").cast("bigint").alias("extra_items"))


def validate_calculation(source: DataFrame, target: DataFrame, keys: list[str], quantity: str, unit: str,
                         tolerance: float = 1e-6) -> DataFrame:
    """Quantities of matching keys in a source and a target compared, one
    row per key: match, quantity_differs, unit_differs, missing_quantity
    (the target has none or zero), missing (source only) or extra (target
    only).  Both sides must be unique per key."""
    a = source.select(*keys, F.col(quantity).cast("double").alias("source_quantity"),
                      F.col(unit).alias("source_unit"), F.lit(True).alias("_in_source"))
    b = target.select(*keys, F.col(quantity).cast("double").alias("target_quantity"),
                      F.col(unit).alias("target_unit"), F.lit(True).alias("_in_target"))
    j = a.join(b, keys, "full_outer")
    sq, tq = F.col("source_quantity"), F.col("target_quantity")
    status = (F.when(F.col("_in_target").isNull(), "missing").when(F.col("_in_source").isNull(), "extra")
              .when(tq.isNull() | (tq == 0), "missing_quantity")
              .when(~F.col("source_unit").eqNullSafe(F.col("target_unit")), "unit_differs")
              .when(sq.isNull() | (F.abs(sq - tq) > F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(sq))),
                    "quantity_differs")
              .otherwise("match"))
    return j.select(*keys, "source_quantity", "source_unit", "target_quantity", "target_unit",
                    status.alias("status"))


def validate_logic(summary: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group of a structure summary: whether the target has data the
    source lacks, and whether the item count rose, fell or stayed."""
    change = F.col("target_items") - F.col("source_items")
    return summary.select(
        *group_cols, "source_items", "target_items", change.cast("bigint").alias("item_change"),
        ((F.col("source_items") == 0) & (F.col("target_items") > 0)).alias("target_without_source"),
        F.when(change > 0, "increase").when(change < 0, "decrease").otherwise("same").alias("trend"))


def recipe_versions(recipe_line: DataFrame) -> DataFrame:
    """Current eligible recipe of each (product, brand) and the version it
    replaced: the latest other recipe of the key that took effect on or
    before it (ties to the highest recipe id).  Keys without an earlier
    version are left out."""
    heads = recipe_headers(recipe_line).withColumn("_brand", F.coalesce("brand_id", F.lit(-1)))
    current = (heads.where(F.coalesce("is_current", F.lit(False)) & (F.col("status") == "approved"))
               .groupBy("product_id", "_brand")
               .agg(F.min_by(F.struct("recipe_id", "effective_date"), "recipe_id").alias("c")))
    others = heads.select("product_id", "_brand", F.col("recipe_id").alias("_rid"),
                          F.col("effective_date").alias("_eff"))
    pairs = current.join(others, ["product_id", "_brand"]).where(
        (F.col("_rid") != F.col("c.recipe_id")) & (F.col("_eff") <= F.col("c.effective_date")))
    prev = pairs.groupBy("product_id", "_brand", F.col("c.recipe_id").alias("current_recipe_id")).agg(
        F.max_by("_rid", F.struct("_eff", "_rid")).alias("previous_recipe_id"))
    return prev.select("product_id", F.when(F.col("_brand") != -1, F.col("_brand")).alias("brand_id"),
                       "current_recipe_id", "previous_recipe_id")


def recipe_version_diff(recipe_line: DataFrame) -> DataFrame:
    """Ingredient changes between each product's current recipe and the
    version it replaced: one row per (product, brand, ingredient) with both
    quantities, units and the status of the calculation check, and the
    ingredient counts of both versions with their trend."""
    versions = recipe_versions(recipe_line).withColumn("brand_key", F.coalesce("brand_id", F.lit(-1)))
    lines = recipe_lines(recipe_line).where(F.col("ingredient_id").isNotNull())
    per = lines.groupBy("recipe_id", "ingredient_id").agg(
        F.sum("quantity").alias("quantity"), F.min("unit_code").alias("unit_code"))
    group = ["product_id", "brand_key"]
    pair = versions.select(*group, "previous_recipe_id", "current_recipe_id")
    prev = pair.join(per.withColumnRenamed("recipe_id", "previous_recipe_id"), "previous_recipe_id")
    cur = pair.join(per.withColumnRenamed("recipe_id", "current_recipe_id"), "current_recipe_id")
    calc = validate_calculation(prev, cur, [*group, "ingredient_id"], "quantity", "unit_code")
    summary = validate_logic(structure_summary(validate_structure(prev, cur, group, "ingredient_id"), group), group)
    out = calc.join(summary, group).join(pair, group)
    return out.select("product_id", F.when(F.col("brand_key") != -1, F.col("brand_key")).alias("brand_id"),
                      "previous_recipe_id", "current_recipe_id", "ingredient_id", "source_quantity", "source_unit",
                      "target_quantity", "target_unit", "status",
                      F.col("source_items").alias("previous_items"), F.col("target_items").alias("current_items"),
                      "trend")


def table_counts(t: Tables, names: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    parts = []
    for name in names:
        df = t.read(name)
        key = df.columns[0]
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"),
                            F.countDistinct(key).cast("bigint").alias("distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# jobs over a data folder


def sales_staging_migrate_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate staged rows, write the validation log and the quarantine,
    append passing rows to the sales fact table (once per batch); returns
    the validated rows."""
    t = Tables(spark, root)
    rows = staged(t.sales_detail)
    path = new_output_path(spark, "staging_validated")
    validate_staging(rows, t.dim("store"), t.dim("product"), unit_cost_table(t)).write.mode("error").parquet(path)
    validated = spark.read.parquet(path)
    validation_log(rows).write.mode("error").parquet(new_output_path(spark, "data_validation_log"))
    validated.where(F.col("status") == "failed").write.mode("error").parquet(
        new_output_path(spark, "staging_quarantine"))
    migrate_passed(validated, table_path(spark, "sales_fact", root))
    return validated.select("sales_detail_id", "batch_id", "status", "errors", "store_id", "product_id",
                            "sales_date", "theoretical_cost")


def staging_validation_log_job(spark: SparkSession, root: str) -> DataFrame:
    return validation_log(staged(Tables(spark, root).sales_detail, EXTRACT_COLUMNS))


def sales_rule_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the violations beside the staged rows and returns them."""
    t = Tables(spark, root)
    checked = sales_rule_check(staged(t.sales_detail, RULE_COLUMNS))
    path = new_output_path(spark, "staging_rule_violations")
    checked.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def batch_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return batch_quality_report(staged(t.sales_detail, REFERENCE_COLUMNS), t.dim("store"), t.dim("product"))


def quality_score_job(spark: SparkSession, root: str) -> DataFrame:
    return quality_score(Tables(spark, root).recipe_line)


def cross_source_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cross_source_coverage(t.sales_order_item, t.sales_detail)


def recipe_version_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return recipe_version_diff(Tables(spark, root).recipe_line)


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return table_counts(Tables(spark, root))



# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests

_STAGED = """
staged AS (
    SELECT * FROM sales_detail QUALIFY row_number() OVER (PARTITION BY sales_detail_id ORDER BY loaded_at) = 1
),
checked AS (
    SELECT *, list_filter([
        CASE WHEN sales_date IS NULL THEN 'missing_date' END,
        CASE WHEN sales_quantity IS NULL OR sales_quantity <= 0 THEN 'bad_quantity' END,
        CASE WHEN presales_amount IS NULL OR product_revenue IS NULL THEN 'missing_amount' END,
        CASE WHEN product_revenue > presales_amount THEN 'revenue_above_presales' END,
        CASE WHEN product_discount < 0 THEN 'negative_discount' END,
        CASE WHEN presales_amount - product_discount <> product_revenue THEN 'discount_mismatch' END],
        lambda x: x IS NOT NULL) AS violations
    FROM staged
)
"""

STAGING_VALIDATION_LOG_SQL = "WITH " + _STAGED + """
SELECT batch_id, 1 AS validation_round, 'extract' AS round_name, count(*) AS total_records,
       count(*) FILTER (WHERE sales_date IS NOT NULL AND sales_quantity > 0) AS passed_records,
       count(*) - count(*) FILTER (WHERE sales_date IS NOT NULL AND sales_quantity > 0) AS failed_records,
       CASE WHEN count(*) = count(*) FILTER (WHERE sales_date IS NOT NULL AND sales_quantity > 0)
            THEN 'passed' ELSE 'failed' END AS round_status
FROM staged GROUP BY batch_id
"""

SALES_RULE_CHECK_SQL = "WITH " + _STAGED + """
SELECT sales_detail_id, batch_id, violations, CAST(len(violations) AS INTEGER) AS violation_count
FROM checked WHERE len(violations) > 0
"""

BATCH_QUALITY_REPORT_SQL = "WITH " + _STAGED + """,
flagged AS (
    SELECT c.*, c.store_code NOT IN (SELECT store_code FROM store) AS unknown_store,
           c.product_code NOT IN (SELECT product_code FROM product) AS unknown_product
    FROM checked c
)
SELECT batch_id, count(*) AS total_records,
       count(*) FILTER (WHERE len(violations) = 0 AND NOT unknown_store AND NOT unknown_product) AS clean_records,
       count(*) FILTER (WHERE list_contains(violations, 'missing_date')) AS missing_date,
       count(*) FILTER (WHERE list_contains(violations, 'bad_quantity')) AS bad_quantity,
       count(*) FILTER (WHERE list_contains(violations, 'missing_amount')) AS missing_amount,
       count(*) FILTER (WHERE list_contains(violations, 'revenue_above_presales')) AS revenue_above_presales,
       count(*) FILTER (WHERE list_contains(violations, 'negative_discount')) AS negative_discount,
       count(*) FILTER (WHERE list_contains(violations, 'discount_mismatch')) AS discount_mismatch,
       count(*) FILTER (WHERE unknown_store) AS unknown_store,
       count(*) FILTER (WHERE unknown_product) AS unknown_product,
       round(CAST(count(*) FILTER (WHERE len(violations) = 0 AND NOT unknown_store AND NOT unknown_product)
                  AS DOUBLE) / count(*) * 100, 2) AS quality_score,
       CASE WHEN quality_score >= 95 THEN 'A' WHEN quality_score >= 85 THEN 'B' WHEN quality_score >= 70 THEN 'C'
            ELSE 'D' END AS grade
FROM flagged GROUP BY batch_id
"""

CROSS_SOURCE_COVERAGE_SQL = """
WITH pos AS (
    SELECT upper(trim(product_code)) AS product_code, count(DISTINCT order_item_id) AS pos_lines
    FROM sales_order_item GROUP BY 1
),
sheets AS (
    SELECT upper(trim(product_code)) AS product_code, count(DISTINCT sales_detail_id) AS sheet_rows
    FROM sales_detail GROUP BY 1
)
SELECT COALESCE(p.product_code, s.product_code) AS product_code, p.product_code IS NOT NULL AS in_pos,
       s.product_code IS NOT NULL AS in_sheets,
       CASE WHEN p.product_code IS NOT NULL AND s.product_code IS NOT NULL THEN 'both'
            WHEN p.product_code IS NOT NULL THEN 'pos_only' ELSE 'sheet_only' END AS coverage,
       COALESCE(p.pos_lines, 0) AS pos_lines, COALESCE(s.sheet_rows, 0) AS sheet_rows
FROM pos p FULL OUTER JOIN sheets s ON p.product_code = s.product_code
"""


ISSUE_SEVERITY = {"unknown_source": "critical", "fewer_ingredients": "warning", "more_ingredients": "warning", "missing_quantity": "warning", "no_card": "info"}


def issue_report(recipe_line: DataFrame, product: DataFrame) -> DataFrame:
    """Problems in recipe cards: each product and brand's current card against the
    one it replaced, lines without a quantity, and dishes without a card."""
    used = recipe_lines(recipe_line).where(F.col("ingredient_id").isNotNull())
    counts = used.groupBy("recipe_id").agg(F.count("*").alias("n"), F.count_if(F.coalesce("quantity", F.lit(0)) == 0).alias("missing"))
    cards = current_recipe_version(recipe_line).join(counts, "recipe_id", "left").na.fill(0, ["n", "missing"])
    replaced = F.lag("n").over(Window.partitionBy("product_id", "brand_id").orderBy("recipe_id"))
    cards = cards.withColumn("before", replaced).where("is_current")
    n, before = F.col("n"), F.col("before")
    issue = lambda name, when, count: F.when(when, F.struct(F.lit(name).alias("issue"), count.cast("bigint").alias("issue_count")))
    found = F.array(issue("unknown_source", (before == 0) & (n > 0), n), issue("fewer_ingredients", n < before, before - n),
                    issue("more_ingredients", (before > 0) & (n > before), n - before), issue("missing_quantity", F.col("missing") > 0, F.col("missing")))
    problems = cards.select("product_id", "brand_id", F.explode(F.array_compact(found)).alias("found")).select("product_id", "brand_id", "found.*")
    dishes = product.where((F.col("product_type") == "finished") & F.col("is_active") & F.col("is_saleable"))
    without = dishes.join(cards.select("product_id"), "product_id", "left_anti").select(
        "product_id", F.lit(None).cast("bigint").alias("brand_id"), F.lit("no_card").alias("issue"), F.lit(1).cast("bigint").alias("issue_count"))
    severity = F.create_map(*[F.lit(x) for pair in ISSUE_SEVERITY.items() for x in pair])
    return problems.unionByName(without).select("product_id", "brand_id", "issue", severity[F.col("issue")].alias("severity"), "issue_count")


def issue_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return issue_report(t.recipe_line, t.dim("product"))

# Rows and distinct first-column values of every loaded table.
TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys FROM {name}"
    for name, key in (("product", "product_id"), ("recipe_line", "recipe_id"), ("product_sku", "sku_id"),
                      ("price_threshold", "threshold_id"), ("store", "store_id"), ("staff_role", "employee_id"),
                      ("sales_order", "order_id"), ("sales_order_item", "order_item_id"),
                      ("sales_detail", "sales_detail_id"), ("inventory_transaction", "transaction_id"),
                      ("store_purchase_price", "price_id"), ("platform_daily_export", "export_file")))


def _sales_staging_migrate_sql() -> str:
    from mensa.plans.recipes import MENU_COST_CTES
    return "WITH RECURSIVE " + MENU_COST_CTES + """,
rows AS (SELECT DISTINCT * FROM sales_detail),
chk AS (
    SELECT d.*, s.store_id AS sid, p.product_id AS pid,
           list_filter([CASE WHEN d.sales_date IS NULL THEN 'missing_date' END,
                        CASE WHEN d.sales_quantity IS NULL OR d.sales_quantity <= 0 THEN 'bad_quantity' END,
                        CASE WHEN s.store_id IS NULL THEN 'unknown_store' END,
                        CASE WHEN p.product_id IS NULL THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS errors
    FROM rows d LEFT JOIN store s ON s.store_code = d.store_code LEFT JOIN product p ON p.product_code = d.product_code
)
SELECT c.sales_detail_id, c.batch_id, CASE WHEN len(c.errors) = 0 THEN 'passed' ELSE 'failed' END AS status, c.errors,
       CASE WHEN len(c.errors) = 0 THEN c.sid END AS store_id, CASE WHEN len(c.errors) = 0 THEN c.pid END AS product_id,
       c.sales_date,
       CASE WHEN len(c.errors) = 0 THEN CAST(round(c.sales_quantity * CAST(COALESCE(u.unit_cost, 0) AS DECIMAL(28,12)), 2)
                                             AS DECIMAL(20,2)) END AS theoretical_cost
FROM chk c LEFT JOIN unit_cost u ON u.product_id = c.pid
"""


SALES_STAGING_MIGRATE_SQL = _sales_staging_migrate_sql()
