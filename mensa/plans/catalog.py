"""Master data: name normalisation and matching, unit conversion, store
directory and catalogue counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.functions.rules import normalize_name, pct
from mensa.operators.blocks import forward_fill_blocks
from mensa.operators.stage import stage
from mensa.plans.recipes import recipe_headers, recipe_lines, is_eligible, unit_cost_table
from mensa.session import new_output_path
from mensa.sources.tables import Tables

# General unit conversions (from unit, to base unit, factor); one hop only,
# no chaining and no inversion.
GENERAL_CONVERSIONS = (("kg", "g", 1000), ("jin", "g", 500), ("liang", "g", 50), ("l", "ml", 1000))


def normalize_names(product: DataFrame, *name_sources: DataFrame) -> DataFrame:
    """Names that share a canonical form, with their raw variants."""
    names = product.select("product_name")
    for src in name_sources:
        names = names.unionByName(src.select("product_name"))
    names = names.distinct().withColumn("canonical_name", normalize_name(F.col("product_name")))
    groups = names.groupBy("canonical_name").agg(
        F.array_sort(F.collect_set("product_name")).alias("variants"))
    counts = (product.select("product_id", normalize_name(F.col("product_name")).alias("canonical_name"))
              .groupBy("canonical_name").agg(F.countDistinct("product_id").alias("product_count")))
    return groups.join(counts, "canonical_name", "left").select(
        "canonical_name", "variants", F.size("variants").cast("int").alias("variant_count"),
        F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"))


def match_names(names: DataFrame, candidates: DataFrame, value: str, aliases: DataFrame | None = None,
                pick: str = "min") -> DataFrame:
    """Three-tier name match of the distinct ``product_name`` values of
    ``names`` against ``candidates`` (``product_name`` and ``value``):
    exact name, else normalised name, else an alias (``alias_name`` ->
    ``product_name`` of a candidate, matched on the normalised alias).
    Several candidates in a tier resolve to the smallest (``pick='min'``) or
    largest value.  Returns product_name, the value and the tier (none when
    nothing matched).  Candidates and aliases are name lists bounded by the
    menu; the names side is distinct before any join."""
    agg = F.min if pick == "min" else F.max
    distinct = names.select("product_name").distinct().withColumn("_norm", normalize_name(F.col("product_name")))
    exact = candidates.groupBy("product_name").agg(agg(value).alias("_exact"))
    norm = (candidates.groupBy(normalize_name(F.col("product_name")).alias("_norm"))
            .agg(agg(value).alias("_normalised")))
    out = distinct.join(exact, "product_name", "left").join(norm, "_norm", "left")
    tiers = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_normalised").isNotNull(), "normalised")
    found = F.coalesce("_exact", "_normalised")
    if aliases is not None:
        via = (aliases.select(normalize_name(F.col("alias_name")).alias("_norm"), "product_name")
               .join(candidates.select("product_name", value), "product_name")
               .groupBy("_norm").agg(agg(value).alias("_alias")))
        out = out.join(via, "_norm", "left")
        tiers = tiers.when(F.col("_alias").isNotNull(), "alias")
        found = F.coalesce(found, F.col("_alias"))
    return out.select("product_name", found.alias(value), tiers.otherwise("none").alias("tier"))


def resolve_product_names(names: DataFrame, product: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Match names to products: exact name, else normalised name, else an
    alias when an alias table is given, else none; several candidates
    resolve to the lowest product id."""
    return match_names(names, product.select("product_name", "product_id"), "product_id", aliases)


def resolve_yields(names: DataFrame, yields: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Yield rate per name by the same three tiers against a yield table
    (``product_name``, ``yield_rate``); 1.0 when no tier matches."""
    matched = match_names(names, yields.select("product_name", "yield_rate"), "yield_rate", aliases)
    return matched.withColumn("yield_rate", F.coalesce(F.col("yield_rate").cast("double"), F.lit(1.0)))


def product_no_cost(product: DataFrame, recipe_line: DataFrame, unit_cost: DataFrame) -> DataFrame:
    heads = recipe_headers(recipe_line)
    has = heads.where(is_eligible(heads)).select("product_id").distinct().withColumn("_has", F.lit(True))
    rows = (product.where(F.coalesce("is_active", F.lit(False)) & F.coalesce("is_saleable", F.lit(False)))
            .join(has, "product_id", "left").join(unit_cost.select("product_id", "unit_cost"), "product_id", "left"))
    reason = F.when(F.col("_has").isNull(), "no_recipe").when(F.col("unit_cost") == 0, "zero_cost")
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "product_id", "product_code", "category_name", "selling_price", "reason")


def store_directory(store: DataFrame, staff_role: DataFrame) -> DataFrame:
    managers = (staff_role.where(F.coalesce("is_active", F.lit(False)) & (F.col("role_code") == "store_manager")
                                 & (F.col("scope_type") == "store"))
                .groupBy(F.col("scope_id").alias("store_id"))
                .agg(F.min_by(F.struct("employee_id", "employee_name"), "employee_id").alias("m")))
    return store.join(managers, "store_id", "left").select(
        "store_id", "store_code", "brand_id", "opened_date", F.col("m.employee_id").alias("manager_id"),
        F.col("m.employee_name").alias("manager_name")).orderBy(
        F.col("brand_id").asc_nulls_last(), "opened_date", "store_id")


def category_counts(product: DataFrame) -> DataFrame:
    rows = product.where(F.coalesce("is_active", F.lit(False)) & (F.col("product_type") == "raw_material"))
    return rows.groupBy("category_id").agg(F.min("category_name").alias("category_name"),
                                            F.count(F.lit(1)).cast("bigint").alias("material_count"))


def _factor_table(spark) -> DataFrame:
    return spark.createDataFrame(list(GENERAL_CONVERSIONS), "unit_code string, base_unit string, factor int")


def convert_units(recipe_line: DataFrame, product: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recipe line quantities in the ingredient's base unit, and the lines
    without a conversion rule (rejects)."""
    lines = recipe_lines(recipe_line).where(F.col("ingredient_id").isNotNull()).join(
        product.select(F.col("product_id").alias("ingredient_id"), "base_unit"), "ingredient_id")
    rules = F.broadcast(_factor_table(recipe_line.sparkSession))
    joined = lines.join(rules, ["unit_code", "base_unit"], "left")
    factor = F.when(F.col("unit_code") == F.col("base_unit"), F.lit(1)).otherwise(F.col("factor"))
    with_factor = joined.withColumn("_factor", factor)
    converted = with_factor.where(F.col("_factor").isNotNull()).select(
        "recipe_id", "line_no", "ingredient_id", "base_unit",
        (F.col("quantity") * F.col("_factor")).cast("decimal(20,3)").alias("base_quantity"))
    rejects = with_factor.where(F.col("_factor").isNull()).select(
        "recipe_id", "line_no", "ingredient_id", "unit_code", "base_unit", "quantity")
    return converted, rejects


# --------------------------------------------------------------------------
# jobs over a data folder


def normalize_names_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return normalize_names(t.product, t.sales_order_item, t.sales_detail)


def resolve_product_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the unmatched names as a report and returns every match."""
    t = Tables(spark, root)
    matched = resolve_product_names(t.sales_detail, t.dim("product"))
    path = new_output_path(spark, "product_name_matches")
    matched.write.mode("error").parquet(path)
    result = spark.read.parquet(path)
    result.where(F.col("tier") == "none").write.mode("error").parquet(new_output_path(spark, "unmatched_names"))
    return result


def product_no_cost_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_no_cost(t.product, t.recipe_line, unit_cost_table(t))


def store_directory_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return store_directory(t.store, t.staff_role)


def category_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return category_counts(Tables(spark, root).product)


def convert_units_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    converted, rejects = convert_units(t.recipe_line, t.dim("product"))
    rejects.write.mode("error").parquet(new_output_path(spark, "unit_conversion_rejects"))
    return converted


def unit_conversion_closure(conversions: DataFrame) -> DataFrame:
    """Conversion edges with their inverses added where missing, one row per
    (from, to, product) with product null for general rules.  A given edge
    wins over a derived inverse; edges with a factor that is not positive
    yield no inverse."""
    inverse = conversions.where(F.col("factor") > 0).select(F.col("to_unit").alias("from_unit"), F.col("from_unit").alias("to_unit"),
                                 (F.lit(1) / F.col("factor")).cast("decimal(20,10)").alias("factor"), "product_id")
    both = conversions.select("from_unit", "to_unit", F.col("factor").cast("decimal(20,10)"), "product_id") \
        .withColumn("_given", F.lit(0)).unionByName(inverse.withColumn("_given", F.lit(1)))
    key = ["from_unit", "to_unit", F.coalesce(F.col("product_id"), F.lit(-1))]
    picked = both.groupBy(*key[:2], key[2].alias("_p")).agg(F.min_by(F.struct("factor", "product_id"), "_given")
                                                             .alias("r"))
    return picked.select("from_unit", "to_unit", "r.factor", "r.product_id")


def unit_conversion_table(product: DataFrame, sku: DataFrame, max_hops: int = 5) -> DataFrame:
    """Every conversion of a product's units over up to ``max_hops`` steps.

    Steps are the general rules, and a ``pack`` of the product for each of its
    active SKUs, both ways.  ``factor`` is that of the shortest way.  Where ways
    disagree, as with packs of different sizes, the row ``contradicts`` and shows
    the ``lowest`` and ``highest`` factor.  Ways never pass a unit twice, so
    circles end."""
    rules = F.array(*[F.struct(F.lit(a).alias("from_unit"), F.lit(b).alias("to_unit"), F.lit(float(n)).alias("factor")) for a, b, n in GENERAL_CONVERSIONS])
    general = product.select("product_id", F.explode(rules).alias("rule")).select("product_id", "rule.*")
    packs = sku.where("is_active and base_unit_quantity > 0").join(product.select("product_id", "base_unit"), "product_id").select(
        "product_id", F.lit("pack").alias("from_unit"), F.col("base_unit").alias("to_unit"), F.col("base_unit_quantity").cast("double").alias("factor"))
    forth = general.unionByName(packs)
    back = forth.select("product_id", F.col("to_unit").alias("from_unit"), F.col("from_unit").alias("to_unit"), (1 / F.col("factor")).alias("factor"))
    steps = forth.unionByName(back).groupBy("product_id", "from_unit", "to_unit").agg(F.min("factor").alias("low"), F.max("factor").alias("high"))
    steps = stage(steps, "unit_steps")
    ways = steps.withColumns({"passed": F.array("from_unit", "to_unit"), "hops": F.lit(1)})
    found = [ways]
    for hops in range(2, max_hops + 1):
        step = steps.select("product_id", F.col("from_unit").alias("to_unit"), F.col("to_unit").alias("next"), F.col("low").alias("l"), F.col("high").alias("h"))
        longer = ways.join(step, ["product_id", "to_unit"]).where(~F.array_contains("passed", F.col("next")))
        ways = stage(longer.select("product_id", "from_unit", F.col("next").alias("to_unit"), (F.col("low") * F.col("l")).alias("low"), (F.col("high") * F.col("h")).alias("high"),
                                   F.concat("passed", F.array("next")).alias("passed"), F.lit(hops).alias("hops")), "unit_ways")
        found.append(ways)
    table = reduce(DataFrame.unionByName, found).groupBy("product_id", "from_unit", "to_unit").agg(
        F.min_by("low", F.struct("hops", "low")).alias("factor"), F.min("hops").alias("hops"), F.min("low").alias("lowest"), F.max("high").alias("highest"))
    return table.withColumn("contradicts", F.col("highest") > F.col("lowest") * (1 + 1e-9))


def unit_conversion_table_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unit_conversion_table(t.product.where("product_type = 'raw_material'"), t.product_sku)


# Units that recipe cards may use besides grams.
CARD_UNITS = ("piece", "l", "ml", "pack")


def recipe_cards(sheet: DataFrame) -> DataFrame:
    """Clean ingredient lines from kitchen sheets, where a dish's number and name stand on its first row only.

    Columns of ``sheet``: ``sheet``, ``sheet_row``, ``dish_number``, ``dish_name``,
    ``ingredient_name``, ``unit``, ``quantity`` and ``yield_rate``, the last three as
    text.  Quantities not yet filled in are null, unknown units are grams, and
    yields above 1 are percentages."""
    dish = F.when(F.col("dish_number").isNotNull(), F.struct("dish_number", "dish_name"))
    rows = forward_fill_blocks(sheet.withColumn("dish", dish), ["sheet"], "sheet_row", "dish", skip=~F.coalesce(F.col("ingredient_name").rlike(r"[^\s\u3000]"), F.lit(False)))
    number = lambda text: F.trim(text).try_cast("double")
    strip = lambda text: F.regexp_replace(text, r"^[\s\u3000]+|[\s\u3000]+$", "")
    unit, rate = F.lower(F.trim("unit")), number("yield_rate")
    name = F.translate(strip("dish.dish_name"), "（）", "()")
    return rows.select(
        "sheet", "dish.dish_number", F.col("seq").cast("int").alias("sequence_no"), name.alias("dish_name"), strip("ingredient_name").alias("ingredient_name"),
        F.when(number("quantity") > 0, number("quantity")).alias("quantity"), F.when(unit.isin(*CARD_UNITS), unit).otherwise("g").alias("unit_code"),
        F.when(rate > 1, rate / 100).when(rate > 0, rate).otherwise(1.0).alias("yield_rate"), F.col("is_first").alias("is_main"))


def link_products(rows: DataFrame, product: DataFrame, name_col: str = "ingredient_name",
                  type_col: str = "ingredient_type", id_col: str = "ingredient_id") -> DataFrame:
    """Fill a missing product id by exact name and product type (lowest id
    when several match); ids already set are kept."""
    candidates = (product.groupBy(F.col("product_name").alias(name_col), F.col("product_type").alias(type_col))
                  .agg(F.min("product_id").alias("_match")))
    out = rows.join(candidates, [name_col, type_col], "left")
    return out.withColumn(id_col, F.coalesce(F.col(id_col), F.col("_match"))).drop("_match")


# Counting words that make a pack's base unit "piece" if it states no weight or volume.
COUNTING_WORDS = ("个", "只", "条", "块", "包", "袋", "瓶", "盒", "罐", "张", "片", "根", "颗")
WEIGHT = r"[0-9]\s*(k?g|克|千克|公斤|斤)"
VOLUME = r"[0-9]\s*(ml|l|毫升|升)"


def conform_raw_materials(rows: DataFrame, category_codes: DataFrame | None = None) -> DataFrame:
    """Price-list rows into material rows: base unit from the pack spec (a
    stated volume -> ml, a stated weight -> g, else a counting word -> piece, else g), unit price = pack price / base
    quantity (0 when the quantity is not positive), a description with '-'
    for missing parts, and the category code (OTHER when unknown)."""
    spec = F.lower(F.coalesce(F.col("spec"), F.lit("")))
    counting = F.lit(False)
    for w in COUNTING_WORDS:
        counting = counting | spec.contains(w)
    base_unit = F.when(spec.rlike(VOLUME), "ml").when(spec.rlike(WEIGHT), "g").when(counting, "piece").otherwise("g")
    unit_price = F.when(F.col("base_qty") > 0, F.col("base_price") / F.col("base_qty")).otherwise(F.lit(0))
    desc = F.concat_ws(" / ", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in ("brand", "spec", "origin")])
    out = rows.withColumns({"base_unit": base_unit, "unit_price": unit_price.cast("decimal(18,6)"),
                            "description": desc})
    if category_codes is not None:
        out = out.join(category_codes, "category_label", "left").withColumn(
            "category_code", F.coalesce(F.col("category_code"), F.lit("OTHER")))
    return out


# Gross requirement per ingredient over the current approved recipes of
# finished products: net usage = quantity x (1 - waste rate), gross = net /
# usage yield (a missing or non-positive yield counts as 1).
GROSS_REQUIREMENTS_SQL = """
WITH lines AS (
  SELECT DISTINCT recipe_id, line_no, product_id, ingredient_id, quantity, waste_rate, usage_yield_rate
  FROM recipe_line
  WHERE line_no IS NOT NULL AND ingredient_id IS NOT NULL AND coalesce(is_current, false) AND status = 'approved'
)
SELECT l.ingredient_id,
       sum(CAST(l.quantity * (1 - coalesce(l.waste_rate, 0)) AS DOUBLE)) AS net_quantity,
       sum(CAST(l.quantity * (1 - coalesce(l.waste_rate, 0)) AS DOUBLE)
           / CASE WHEN l.usage_yield_rate > 0 THEN CAST(l.usage_yield_rate AS DOUBLE) ELSE 1.0 END) AS gross_quantity,
       count(DISTINCT l.product_id) AS product_count
FROM lines l JOIN product p ON p.product_id = l.product_id AND p.product_type = 'finished'
GROUP BY l.ingredient_id
"""

# Recipe lines, lines whose ingredient is a known product, and the linked share in percent.
INGREDIENT_LINK_RATE_SQL = """
WITH lines AS (SELECT DISTINCT recipe_id, line_no, ingredient_id FROM recipe_line WHERE line_no IS NOT NULL)
SELECT count(*) AS total_lines, count(p.product_id) AS linked_lines,
       round(100.0 * count(p.product_id) / nullif(count(*), 0), 2) AS link_rate
FROM lines l LEFT JOIN product p ON p.product_id = l.ingredient_id
"""

# Lines of current recipes whose quantity is missing or zero.
MISSING_QUANTITIES_SQL = """
WITH lines AS (
  SELECT DISTINCT recipe_id, recipe_code, product_id, line_no, ingredient_id, quantity, unit_code, is_current
  FROM recipe_line WHERE line_no IS NOT NULL
)
SELECT recipe_id, recipe_code, product_id, line_no, ingredient_id, quantity, unit_code
FROM lines WHERE coalesce(is_current, false) AND (quantity IS NULL OR quantity = 0)
ORDER BY recipe_code, line_no
"""


def gross_requirements(recipe_line: DataFrame, product: DataFrame) -> DataFrame:
    """Gross purchase requirement of each ingredient for one portion of
    every finished product's current recipes: net usage / usage yield."""
    heads = recipe_headers(recipe_line)
    lines = (recipe_lines(recipe_line).where(F.col("ingredient_id").isNotNull())
             .join(heads.where(is_eligible(heads)).select("recipe_id"), "recipe_id")
             .join(product.where(F.col("product_type") == "finished").select("product_id"), "product_id"))
    yield_rate = F.when(F.col("usage_yield_rate") > 0, F.col("usage_yield_rate")).otherwise(F.lit(1))
    net = F.col("quantity") * (F.lit(1) - F.coalesce(F.col("waste_rate"), F.lit(0)))
    return lines.groupBy("ingredient_id").agg(
        F.sum(net.cast("double")).alias("net_quantity"),
        F.sum((net / yield_rate).cast("double")).alias("gross_quantity"),
        F.countDistinct("product_id").cast("bigint").alias("product_count"))


def ingredient_link_rate(recipe_line: DataFrame, product: DataFrame) -> DataFrame:
    """One row: recipe lines, lines whose ingredient is a known product, and the rate."""
    lines = recipe_lines(recipe_line).join(
        product.select(F.col("product_id").alias("ingredient_id"), F.lit(1).alias("_known")), "ingredient_id", "left")
    return lines.agg(F.count(F.lit(1)).cast("bigint").alias("total_lines"),
                     F.count("_known").cast("bigint").alias("linked_lines")).withColumn(
        "link_rate", pct(F.col("linked_lines"), F.col("total_lines")))


def missing_quantities(recipe_line: DataFrame) -> DataFrame:
    """Lines of current recipes with no usable quantity (null or 0)."""
    heads = recipe_headers(recipe_line).where(F.coalesce("is_current", F.lit(False)))
    lines = recipe_lines(recipe_line).where(F.col("quantity").isNull() | (F.col("quantity") == 0))
    return lines.join(heads.select("recipe_id", F.col("recipe_code").alias("_code")), "recipe_id").select(
        "recipe_id", F.col("_code").alias("recipe_code"), "product_id", "line_no", "ingredient_id", "quantity",
        "unit_code").orderBy("recipe_code", "line_no")


def gross_requirements_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gross_requirements(t.recipe_line, t.dim("product"))


def ingredient_link_rate_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingredient_link_rate(t.recipe_line, t.dim("product"))


def missing_quantities_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_quantities(Tables(spark, root).recipe_line)


# Active raw materials per category.
CATEGORY_COUNTS_SQL = """
SELECT category_id, min(category_name) AS category_name, count(*) AS material_count
FROM product WHERE is_active AND product_type = 'raw_material' GROUP BY category_id
"""

# Stores with their lowest-id active store manager, by brand and opening date.
STORE_DIRECTORY_SQL = """
WITH managers AS (
  SELECT scope_id AS store_id, min(employee_id) AS manager_id FROM staff_role
  WHERE is_active AND role_code = 'store_manager' AND scope_type = 'store' GROUP BY scope_id
)
SELECT s.store_id, s.store_code, s.brand_id, s.opened_date, m.manager_id,
       (SELECT min(r.employee_name) FROM staff_role r WHERE r.employee_id = m.manager_id AND r.is_active
          AND r.role_code = 'store_manager' AND r.scope_type = 'store' AND r.scope_id = s.store_id) AS manager_name
FROM store s LEFT JOIN managers m ON m.store_id = s.store_id
ORDER BY s.brand_id NULLS LAST, s.opened_date, s.store_id
"""

# Recipe line quantities in the ingredient's base unit (one-hop general rules).
CONVERT_UNITS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM recipe_line WHERE line_no IS NOT NULL AND ingredient_id IS NOT NULL),
rules(unit_code, base_unit, factor) AS (VALUES ('kg', 'g', 1000), ('jin', 'g', 500), ('liang', 'g', 50), ('l', 'ml', 1000))
SELECT l.recipe_id, l.line_no, l.ingredient_id, p.base_unit,
       CAST(l.quantity * CASE WHEN l.unit_code = p.base_unit THEN 1 ELSE r.factor END AS DECIMAL(20,3)) AS base_quantity
FROM lines l JOIN product p ON p.product_id = l.ingredient_id
LEFT JOIN rules r ON r.unit_code = l.unit_code AND r.base_unit = p.base_unit
WHERE l.unit_code = p.base_unit OR r.factor IS NOT NULL
"""


def _product_no_cost_sql() -> str:
    from mensa.plans.recipes import MENU_COST_CTES
    return "WITH RECURSIVE " + MENU_COST_CTES + """
SELECT p.product_id, p.product_code, p.category_name, p.selling_price,
       CASE WHEN NOT u.has_recipe THEN 'no_recipe' ELSE 'zero_cost' END AS reason
FROM product p JOIN unit_cost u ON u.product_id = p.product_id
WHERE p.is_active AND p.is_saleable AND (NOT u.has_recipe OR u.unit_cost = 0)
"""


PRODUCT_NO_COST_SQL = _product_no_cost_sql()


def _name_form_sql(col: str) -> str:
    """The canonical name form as a DuckDB expression, for the traditional characters that dish names use."""
    return (f"regexp_replace(translate(COALESCE({col}, ''), '麵雞魚湯飯蝦腸鴨鍋餅（）', '面鸡鱼汤饭虾肠鸭锅饼()'), "
            "'^[\\s\u3000]+|[\\s\u3000]+$', '', 'g')")


NORMALIZE_NAMES_SQL = f"""
WITH names AS (
    SELECT product_name FROM product UNION SELECT product_name FROM sales_order_item
    UNION SELECT product_name FROM sales_detail
),
g AS (
    SELECT {_name_form_sql("product_name")} AS canonical_name, list_sort(list_distinct(list(product_name))) AS variants
    FROM names GROUP BY 1
),
c AS (
    SELECT {_name_form_sql("product_name")} AS canonical_name, count(DISTINCT product_id) AS product_count
    FROM product GROUP BY 1
)
SELECT g.canonical_name, g.variants, CAST(len(g.variants) AS INTEGER) AS variant_count,
       COALESCE(c.product_count, 0) AS product_count
FROM g LEFT JOIN c ON c.canonical_name = g.canonical_name
"""

RESOLVE_PRODUCT_NAMES_SQL = f"""
WITH names AS (SELECT DISTINCT product_name, {_name_form_sql("product_name")} AS n FROM sales_detail),
exact AS (SELECT product_name, min(product_id) AS pid FROM product GROUP BY 1),
normp AS (SELECT {_name_form_sql("product_name")} AS n, min(product_id) AS pid FROM product GROUP BY 1)
SELECT x.product_name, COALESCE(e.pid, p.pid) AS product_id,
       CASE WHEN e.pid IS NOT NULL THEN 'exact' WHEN p.pid IS NOT NULL THEN 'normalised' ELSE 'none' END AS tier
FROM names x LEFT JOIN exact e ON e.product_name = x.product_name LEFT JOIN normp p ON p.n = x.n
"""
