"""Recipe cards: line costs, recipe costs, multi-level explosion and unit cost.

Recipe tables describe the menu, whose size does not grow with sales, so the
results here are small; the sales jobs broadcast the per-product unit cost
table instead of exploding recipes per sale (cost is linear in quantity).

Explosion keeps one row per (root, level, ingredient) rather than one per
path: every quantity and cost is linear in the parent quantity, so summing
parents first and multiplying once gives the same totals while the frontier
stays bounded by roots x products, cycles included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mensa.functions.rules import pct
from mensa.operators.dedup import distinct_by, latest_by, one_per_key
from mensa.operators.stage import stage
from mensa.session import checkpoint_dir, exists, new_output_path, table_path
from mensa.sources.tables import Tables

MAX_LEVEL = 10

HEADER_COLUMNS = ("recipe_id", "recipe_code", "product_id", "version", "brand_id",
                  "effective_date", "is_current", "status", "yield_quantity")


def is_eligible(df: DataFrame):
    """Recipes that count for costing: current and approved."""
    return F.coalesce(df["is_current"], F.lit(False)) & (df["status"] == "approved")


def recipe_headers(recipe_line: DataFrame) -> DataFrame:
    """One row per recipe with its header columns."""
    return one_per_key(recipe_line.select(*HEADER_COLUMNS), "recipe_id")


def recipe_lines(recipe_line: DataFrame) -> DataFrame:
    """One row per recipe line; header-only rows (no line number) are left out."""
    return distinct_by(recipe_line.where(F.col("line_no").isNotNull()), ["recipe_id", "line_no"])


def line_costs(recipe_line: DataFrame, product: DataFrame) -> DataFrame:
    """Cost of each recipe line.

    price = the line's unit price, else the ingredient's standard cost;
    line_cost = quantity x price / usage yield (a missing or zero yield counts
    as 1), rounded to 6 digits; net_quantity = quantity x (1 - waste rate).
    """
    ing = product.select(
        F.col("product_id").alias("ingredient_id"),
        F.col("current_cost").alias("_ingredient_cost"),
        F.col("product_type").alias("ingredient_product_type"),
    )
    lines = recipe_lines(recipe_line).join(ing, "ingredient_id", "left")
    price = F.coalesce(F.col("unit_price"), F.col("_ingredient_cost").cast("decimal(18,6)"))
    yield_rate = F.when(F.col("usage_yield_rate") != 0, F.col("usage_yield_rate")).otherwise(F.lit(1))
    cost = F.round(F.col("quantity") * price / yield_rate, 6)
    return lines.select(
        "recipe_id", "line_no", "product_id", "brand_id", "is_current", "status",
        "yield_quantity", "ingredient_id", "ingredient_product_type", "quantity",
        "is_main_ingredient",
        (F.col("quantity") * (F.lit(1) - F.coalesce(F.col("waste_rate"), F.lit(0))))
        .cast("double").alias("net_quantity"),
        price.cast("double").alias("price"),
        cost.cast("double").alias("line_cost"),
        F.when(F.col("unit_price").isNotNull(), "line")
        .when(F.col("_ingredient_cost").isNotNull(), "product")
        .otherwise("none").alias("price_source"),
    )


def recipe_item_cost(recipe_line: DataFrame, product: DataFrame) -> DataFrame:
    return line_costs(recipe_line, product).select(
        "recipe_id", "line_no", "ingredient_id", "net_quantity", "line_cost", "price_source")


def recipe_standard_cost(recipe_line: DataFrame, product: DataFrame) -> DataFrame:
    """Per recipe (any version, brand, status): rounded sum of line costs."""
    per_recipe = (line_costs(recipe_line, product)
                  .groupBy("recipe_id")
                  .agg(F.sum("line_cost").alias("_cost"),
                       F.count(F.lit(1)).alias("item_count"),
                       F.count_if(F.col("line_cost").isNull()).alias("unpriced_count")))
    return (recipe_headers(recipe_line).select("recipe_id", "product_id")
            .join(per_recipe, "recipe_id", "left")
            .select("recipe_id", "product_id",
                    F.round(F.coalesce(F.col("_cost"), F.lit(0.0)).cast("decimal(38,8)"), 2)
                    .cast("decimal(20,2)").alias("standard_cost"),
                    F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
                    F.coalesce("unpriced_count", F.lit(0)).cast("bigint").alias("unpriced_count")))


def cost_percentage(recipe_line: DataFrame, product: DataFrame) -> DataFrame:
    """Share of each line in its recipe's cost."""
    lines = line_costs(recipe_line, product)
    total = F.sum("line_cost").over(Window.partitionBy("recipe_id"))
    return lines.select("recipe_id", "line_no", pct(F.col("line_cost"), total).alias("cost_percentage"))


def recipe_cost_full(recipe_line: DataFrame, product: DataFrame) -> DataFrame:
    """Approved recipes with total cost and cost per yield unit."""
    std = recipe_standard_cost(recipe_line, product).select("recipe_id", "standard_cost")
    heads = recipe_headers(recipe_line).where(F.col("status") == "approved")
    return heads.join(std, "recipe_id").select(
        "recipe_id", "product_id", "version", "brand_id", "is_current", "yield_quantity",
        F.col("standard_cost").alias("total_cost"),
        F.when(F.col("yield_quantity") > 0,
               F.round(F.col("standard_cost") / F.col("yield_quantity"), 4)).cast("double").alias("unit_cost"))


def recipe_completeness(recipe_line: DataFrame) -> DataFrame:
    """Line counts of every current recipe, header-only recipes included."""
    heads = recipe_headers(recipe_line).where(F.coalesce("is_current", F.lit(False)))
    counts = (recipe_lines(recipe_line).groupBy("recipe_id")
              .agg(F.count("ingredient_id").alias("item_count"),
                   F.count_if(F.coalesce("is_main_ingredient", F.lit(False))).alias("main_count")))
    return heads.join(counts, "recipe_id", "left").select(
        "recipe_id", "product_id", "status",
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
        F.coalesce("main_count", F.lit(0)).cast("bigint").alias("main_count"))


def current_recipe_version(recipe_line: DataFrame) -> DataFrame:
    """At most one current recipe per (product, brand): the newest write wins."""
    heads = recipe_headers(recipe_line)
    flagged = heads.where(F.coalesce("is_current", F.lit(False)))
    winners = (flagged.groupBy("product_id", F.coalesce("brand_id", F.lit(-1)).alias("_brand"))
               .agg(F.max("recipe_id").alias("recipe_id"))
               .select("recipe_id", F.lit(True).alias("_keep")))
    out = heads.join(winners, "recipe_id", "left")
    new_flag = F.coalesce("_keep", F.lit(False))
    return out.select("recipe_id", "product_id", "brand_id", new_flag.alias("is_current"),
                      (new_flag != F.coalesce("is_current", F.lit(False))).alias("changed"))


# --------------------------------------------------------------------------
# explosion


def _eligible_lines(recipe_line: DataFrame, product: DataFrame) -> DataFrame:
    lines = line_costs(recipe_line, product)
    return lines.where(is_eligible(lines) & F.col("ingredient_id").isNotNull()).select(
        F.col("product_id").alias("parent_id"), "yield_quantity", "ingredient_id",
        "ingredient_product_type", "net_quantity", "line_cost", "price")


def explode_levels(recipe_line: DataFrame, product: DataFrame, max_level: int = MAX_LEVEL) -> DataFrame:
    """All explosion rows, one per (root, level, ingredient), every ingredient type.

    Columns: root_product_id, level, ingredient_id, ingredient_product_type,
    qty (sum over paths), cost (sum over paths), price_weight (sum of path
    counts x price), price_paths (paths with a price), paths.

    Each level is written as a table, which cuts the lineage so level k does
    not re-derive levels 1..k-1; the loop runs ``max_level`` times, a number
    fixed by the costing rule rather than by the data.
    """
    lines = stage(_eligible_lines(recipe_line, product), "bom_lines")
    agg_cols = [
        F.sum("qty").alias("qty"), F.sum("cost").alias("cost"),
        F.sum(F.col("price") * F.col("paths")).alias("price_weight"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("paths"))).alias("price_paths"),
        F.sum("paths").alias("paths"),
    ]
    keys = ["root_product_id", "ingredient_id", "ingredient_product_type"]
    level_rows = (lines.select(
        F.col("parent_id").alias("root_product_id"), "ingredient_id", "ingredient_product_type",
        F.col("net_quantity").alias("qty"), F.col("line_cost").alias("cost"), "price",
        F.lit(1).cast("bigint").alias("paths"))
        .groupBy(*keys).agg(*agg_cols)
        .withColumn("level", F.lit(1)))
    level_rows = stage(level_rows, "bom_level")
    levels = [level_rows]
    for level in range(2, max_level + 1):
        frontier = level_rows.where(F.col("ingredient_product_type") == "semi_finished").select(
            "root_product_id", F.col("ingredient_id").alias("parent_id"),
            F.col("qty").alias("parent_qty"), F.col("paths"))
        scale = F.col("parent_qty") / F.when(F.col("yield_quantity") != 0, F.col("yield_quantity").cast("double"))
        level_rows = (frontier.join(lines, "parent_id")
                      .select("root_product_id", "ingredient_id", "ingredient_product_type",
                              (F.col("net_quantity") * scale).alias("qty"),
                              (F.col("line_cost") * scale).alias("cost"),
                              "price", "paths")
                      .groupBy(*keys).agg(*agg_cols)
                      .withColumn("level", F.lit(level)))
        level_rows = stage(level_rows, "bom_level")
        levels.append(level_rows)
    out = levels[0]
    for df in levels[1:]:
        out = out.unionByName(df)
    return out


def explode_bom(recipe_line: DataFrame, product: DataFrame, max_level: int = MAX_LEVEL) -> DataFrame:
    """Raw-material requirement of one unit of every product with an eligible
    recipe, per level: total quantity, mean price used and total cost."""
    rows = explode_levels(recipe_line, product, max_level)
    return rows.where(F.col("ingredient_product_type") == "raw_material").select(
        "root_product_id", F.col("level").cast("int").alias("level"), "ingredient_id",
        F.col("qty").alias("total_quantity"),
        (F.col("price_weight") / F.when(F.col("price_paths") > 0, F.col("price_paths"))).alias("unit_cost"),
        F.col("cost").alias("total_cost"))


def product_unit_cost(recipe_line: DataFrame, product: DataFrame, max_level: int = MAX_LEVEL) -> DataFrame:
    """Exploded raw-material cost of one unit of every product (0 without recipe)."""
    return product_unit_cost_from(explode_bom(recipe_line, product, max_level), recipe_line, product)


def product_unit_cost_from(exploded: DataFrame, recipe_line: DataFrame, product: DataFrame) -> DataFrame:
    """Unit cost from an exploded table: sum of raw-material cost per root."""
    bom = (exploded
           .groupBy("root_product_id").agg(F.sum("total_cost").alias("_cost"))
           .withColumnRenamed("root_product_id", "product_id"))
    heads = recipe_headers(recipe_line)
    has = (heads.where(is_eligible(heads)).select("product_id").distinct()
           .withColumn("has_recipe", F.lit(True)))
    return (product.select("product_id").join(bom, "product_id", "left").join(has, "product_id", "left")
            .select("product_id",
                    F.coalesce("_cost", F.lit(0.0)).cast("double").alias("unit_cost"),
                    F.coalesce("has_recipe", F.lit(False)).alias("has_recipe")))


def current_recipe_of(recipe_line: DataFrame) -> DataFrame:
    """The lowest eligible recipe id of each product (the recipe sales attach to)."""
    heads = recipe_headers(recipe_line)
    return (heads.where(is_eligible(heads)).groupBy("product_id")
            .agg(F.min("recipe_id").alias("recipe_id")))


def recipe_cost_check(recipe_line: DataFrame, product: DataFrame, unit_cost: DataFrame) -> DataFrame:
    """Direct line cost of finished products against their exploded unit cost."""
    lines = _eligible_lines(recipe_line, product)
    finished = product.where(F.col("product_type") == "finished").select(F.col("product_id").alias("parent_id"))
    direct = (lines.join(finished, "parent_id").groupBy("parent_id")
              .agg(F.count(F.lit(1)).alias("item_count"), F.sum("line_cost").alias("direct_cost")))
    return (direct.withColumnRenamed("parent_id", "product_id")
            .join(unit_cost.select("product_id", F.col("unit_cost").alias("exploded_cost")), "product_id")
            .select("product_id", F.col("item_count").cast("bigint"), "direct_cost", "exploded_cost",
                    (F.col("direct_cost") - F.col("exploded_cost")).alias("difference")))


def bom_cycles(recipe_line: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Products on a directed cycle of eligible recipe edges, with the length of
    the shortest cycle through each.

    Breadth-first search from every product over the (small, menu-sized) edge
    table; each step joins the newly reached pairs with the edges and keeps
    only pairs not reached before, so it stops when nothing new is reached.
    """
    heads = recipe_headers(recipe_line)
    eligible = heads.where(is_eligible(heads)).select("recipe_id", F.col("product_id").alias("src"))
    edges = (recipe_lines(recipe_line).where(F.col("ingredient_id").isNotNull())
             .join(eligible, "recipe_id").select("src", F.col("ingredient_id").alias("dst")).distinct())
    edges = edges.checkpoint(eager=True)
    reached = edges.select("src", "dst", F.lit(1).alias("dist"))
    frontier = reached
    cycles = reached.where(F.col("src") == F.col("dst")).select("src", "dist")
    step = 1
    limit = max_steps or edges.count() + 1
    while step < limit:
        step += 1
        nxt = (frontier.select("src", F.col("dst").alias("mid"))
               .join(edges.withColumnRenamed("src", "mid"), "mid")
               .select("src", "dst").distinct()
               .join(reached.select("src", "dst"), ["src", "dst"], "left_anti")
               .withColumn("dist", F.lit(step))).checkpoint(eager=True)
        if nxt.isEmpty():
            break
        cycles = cycles.unionByName(nxt.where(F.col("src") == F.col("dst")).select("src", "dist"))
        reached = reached.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
    return (cycles.groupBy("src").agg(F.min("dist").cast("int").alias("cycle_length"))
            .withColumnRenamed("src", "product_id"))


# --------------------------------------------------------------------------
# jobs over a data folder


_MENU_TABLES: dict[tuple, str] = {}


def _menu_table(t: Tables, name: str, build) -> DataFrame:
    """A table derived from the menu, written once per snapshot of the menu
    tables (their files' sizes and modification times) and read back by every
    later job of the session."""
    spark = t.spark
    key = (spark.sparkContext.applicationId, t.root, name, t.fingerprint("recipe_line", "product"))
    path = _MENU_TABLES.get(key)
    if path is None:
        path = new_output_path(spark, name)
        build().write.mode("error").parquet(path)
        _MENU_TABLES[key] = path
    return spark.read.parquet(path)


_MENU_TABLE_ROWS: dict[tuple, int] = {}


def menu_table_rows(t: Tables, name: str, df: DataFrame) -> int:
    """Rows of a written menu table, counted once per menu snapshot."""
    key = (t.spark.sparkContext.applicationId, t.root, name, t.fingerprint("recipe_line", "product"))
    if key not in _MENU_TABLE_ROWS:
        _MENU_TABLE_ROWS[key] = df.count()
    return _MENU_TABLE_ROWS[key]


def bom_table(t: Tables) -> DataFrame:
    """Exploded raw-material requirement per (root, level, ingredient)."""
    return _menu_table(t, "explode_bom", lambda: explode_bom(t.recipe_line, t.dim("product")))


def unit_cost_table(t: Tables) -> DataFrame:
    """Unit cost table, one row per product, bounded by the product table and
    therefore marked for broadcast by the same size check."""
    def build() -> DataFrame:
        return product_unit_cost_from(bom_table(t), t.recipe_line, t.dim("product"))
    return t.dim("product", _menu_table(t, "product_unit_cost", build))


def explode_bom_job(spark: SparkSession, root: str) -> DataFrame:
    return bom_table(Tables(spark, root))


def product_unit_cost_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the unit cost table for reuse by sales costing and returns it."""
    return unit_cost_table(Tables(spark, root))


def recipe_item_cost_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recipe_item_cost(t.recipe_line, t.dim("product"))


def recipe_standard_cost_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recipe_standard_cost(t.recipe_line, t.dim("product"))


def cost_percentage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cost_percentage(t.recipe_line, t.dim("product"))


def recipe_cost_full_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recipe_cost_full(t.recipe_line, t.dim("product"))


def recipe_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return recipe_completeness(Tables(spark, root).recipe_line)


def current_recipe_version_job(spark: SparkSession, root: str) -> DataFrame:
    """Rewrites the recipe flags into a new recipe table and returns the flags."""
    t = Tables(spark, root)
    flags = current_recipe_version(t.recipe_line)
    rewritten = (t.recipe_line.drop("is_current")
                 .join(flags.select("recipe_id", "is_current"), "recipe_id", "left")
                 .select(*t.recipe_line.columns))
    path = new_output_path(spark, "recipe_line")
    rewritten.write.mode("error").parquet(path)
    return flags


def recipe_cost_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recipe_cost_check(t.recipe_line, t.dim("product"), unit_cost_table(t))


def bom_cycle_report_job(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_dir(spark)
    return bom_cycles(Tables(spark, root).recipe_line)




# --------------------------------------------------------------------------
# reference SQL (DuckDB) used by the tests: a path-by-path recursive
# explosion, independent of the level-aggregated one above.

MENU_COST_CTES = """
lines AS (
    SELECT * FROM recipe_line WHERE line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recipe_id, line_no ORDER BY recipe_id) = 1
),
line_cost AS (
    SELECT l.*, p.product_type AS ingredient_product_type,
           CAST(l.quantity AS DOUBLE) * (1 - COALESCE(CAST(l.waste_rate AS DOUBLE), 0)) AS net_quantity,
           CAST(COALESCE(l.unit_price, p.current_cost) AS DOUBLE) AS price,
           CAST(round(l.quantity * COALESCE(l.unit_price, CAST(p.current_cost AS DECIMAL(18,6)))
                 / CASE WHEN l.usage_yield_rate IS NULL OR l.usage_yield_rate = 0 THEN 1
                        ELSE l.usage_yield_rate END, 6) AS DOUBLE) AS line_cost,
           CASE WHEN l.unit_price IS NOT NULL THEN 'line'
                WHEN p.current_cost IS NOT NULL THEN 'product' ELSE 'none' END AS price_source
    FROM lines l LEFT JOIN product p ON l.ingredient_id = p.product_id
),
eligible AS (
    SELECT product_id AS parent_id, CAST(yield_quantity AS DOUBLE) AS yield_quantity, ingredient_id,
           ingredient_product_type, net_quantity, line_cost, price
    FROM line_cost WHERE is_current AND status = 'approved' AND ingredient_id IS NOT NULL
),
paths(root, lvl, ingredient_id, ingredient_product_type, qty, cost, price) AS (
    SELECT parent_id, 1, ingredient_id, ingredient_product_type, net_quantity, line_cost, price FROM eligible
    UNION ALL
    SELECT b.root, b.lvl + 1, e.ingredient_id, e.ingredient_product_type,
           e.net_quantity * b.qty / NULLIF(e.yield_quantity, 0),
           e.line_cost * b.qty / NULLIF(e.yield_quantity, 0), e.price
    FROM paths b JOIN eligible e ON e.parent_id = b.ingredient_id
    WHERE b.ingredient_product_type = 'semi_finished' AND b.lvl < 10
),
bom AS (
    SELECT root AS root_product_id, lvl AS level, ingredient_id, sum(qty) AS total_quantity,
           avg(price) AS unit_cost, sum(cost) AS total_cost
    FROM paths WHERE ingredient_product_type = 'raw_material' GROUP BY ALL
),
unit_cost AS (
    SELECT p.product_id, COALESCE(c.cost, 0.0) AS unit_cost,
           p.product_id IN (SELECT product_id FROM recipe_line WHERE is_current AND status = 'approved') AS has_recipe
    FROM product p LEFT JOIN (SELECT root_product_id, sum(total_cost) AS cost FROM bom GROUP BY 1) c
         ON c.root_product_id = p.product_id
)
"""

EXPLODE_BOM_SQL = "WITH RECURSIVE " + MENU_COST_CTES + " SELECT * FROM bom"

PRODUCT_UNIT_COST_SQL = "WITH RECURSIVE " + MENU_COST_CTES + " SELECT * FROM unit_cost"

RECIPE_ITEM_COST_SQL = ("WITH " + MENU_COST_CTES.split("eligible AS")[0].rstrip().rstrip(",")
                        + " SELECT recipe_id, line_no, ingredient_id, net_quantity, line_cost, price_source"
                          " FROM line_cost")

RECIPE_STANDARD_COST_SQL = ("WITH " + MENU_COST_CTES.split("eligible AS")[0].rstrip().rstrip(",") + """,
heads AS (SELECT DISTINCT recipe_id, product_id FROM recipe_line)
SELECT h.recipe_id, h.product_id,
       CAST(round(CAST(COALESCE(sum(c.line_cost), 0) AS DECIMAL(38,8)), 2) AS DECIMAL(20,2)) AS standard_cost,
       count(c.line_no) AS item_count, count(c.line_no) - count(c.line_cost) AS unpriced_count
FROM heads h LEFT JOIN line_cost c ON c.recipe_id = h.recipe_id
GROUP BY h.recipe_id, h.product_id
""")

RECIPE_COMPLETENESS_SQL = """
WITH heads AS (SELECT DISTINCT recipe_id, product_id, status FROM recipe_line WHERE is_current),
lines AS (
    SELECT * FROM recipe_line WHERE line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recipe_id, line_no ORDER BY recipe_id) = 1
)
SELECT h.recipe_id, h.product_id, h.status, count(l.ingredient_id) AS item_count,
       count(*) FILTER (WHERE l.is_main_ingredient) AS main_count
FROM heads h LEFT JOIN lines l ON l.recipe_id = h.recipe_id
GROUP BY ALL
"""

CURRENT_RECIPE_VERSION_SQL = """
WITH heads AS (SELECT DISTINCT recipe_id, product_id, brand_id, is_current FROM recipe_line),
winners AS (
    SELECT max(recipe_id) AS recipe_id FROM heads WHERE is_current GROUP BY product_id, brand_id
)
SELECT h.recipe_id, h.product_id, h.brand_id, w.recipe_id IS NOT NULL AS is_current,
       (w.recipe_id IS NOT NULL) <> COALESCE(h.is_current, false) AS changed
FROM heads h LEFT JOIN winners w ON w.recipe_id = h.recipe_id
"""


def yield_changes(product: DataFrame, recipe_line: DataFrame) -> DataFrame:
    """Raw materials whose standard yield differs from the one on the newest current recipe card that has a real yield."""
    lines = recipe_lines(recipe_line)
    lines = lines.where(is_eligible(lines) & (F.col("usage_yield_rate") > 0) & (F.col("usage_yield_rate") < 1))
    lines = lines.select(F.col("ingredient_id").alias("product_id"), "effective_date", "recipe_id", "line_no", F.col("usage_yield_rate").alias("new_yield_rate"))
    newest = latest_by(lines, "product_id", ["effective_date", "recipe_id", "line_no"])
    materials = product.where(F.col("product_type") == "raw_material").select("product_id", F.col("std_yield_rate").alias("old_yield_rate"))
    return (materials.join(newest, "product_id").where(~F.col("old_yield_rate").eqNullSafe(F.col("new_yield_rate")))
            .select("product_id", "old_yield_rate", "new_yield_rate"))


def with_new_yields(product: DataFrame, changes: DataFrame) -> DataFrame:
    """The product table with the changed yields in place."""
    new = product.join(changes.select("product_id", "new_yield_rate"), "product_id", "left")
    return new.withColumn("std_yield_rate", F.coalesce("new_yield_rate", "std_yield_rate")).select(*product.columns)


def yield_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the updated product table and returns what changed since the last run.

    Refreshed yields are kept in a lasting table, each with its time; the
    newest yield of a material takes the place of the given one."""
    t = Tables(spark, root)
    path = table_path(spark, "refreshed_yield", root)
    product = t.product
    if exists(spark, path):
        kept = latest_by(spark.read.parquet(path), "product_id", "refreshed_at").select("product_id", "new_yield_rate")
        product = with_new_yields(product, kept)
    changes = stage(yield_changes(product, t.recipe_line), "yield_changes")
    stage(with_new_yields(product, changes), "product_with_yields")
    changes.withColumn("refreshed_at", F.current_timestamp()).write.mode("append").parquet(path)
    return changes


def brand_unit_cost(recipe_line: DataFrame, product: DataFrame) -> DataFrame:
    """Recipe cost of one unit of every product for each brand that has it.

    At every level a brand's own recipes go before the general ones.  Each brand
    gets its own copy of the menu, told apart by ids that carry the brand, and
    all copies are exploded together."""
    brands = product.where(F.col("brand_id").isNotNull()).select(F.col("brand_id").alias("brand")).distinct()
    lines = recipe_line.where(is_eligible(recipe_line))
    own = lines.join(brands, F.col("brand_id") == F.col("brand"))
    with_own = own.select("brand", "product_id").distinct()
    # A handful of brands, so a few copies of the menu.
    general = lines.where(F.col("brand_id").isNull()).crossJoin(brands).join(with_own, ["brand", "product_id"], "left_anti")
    of_brand = lambda name: F.when(F.col(name).isNotNull(), F.struct("brand", F.col(name).alias("id")))
    menu = own.unionByName(general).withColumns({c: of_brand(c) for c in ("recipe_id", "product_id", "ingredient_id")}).drop("brand")
    items = product.crossJoin(brands).withColumn("product_id", of_brand("product_id"))
    costs = product_unit_cost(menu, items).select(F.col("product_id.brand").alias("brand"), F.col("product_id.id").alias("product_id"), "unit_cost", "has_recipe")
    sold = product.select("product_id", "brand_id").join(costs, "product_id").where(F.col("brand_id").isNull() | (F.col("brand_id") == F.col("brand")))
    source = F.when(F.col("own"), "brand").when(F.col("has_recipe"), "general").otherwise("none")
    return (sold.join(with_own.withColumn("own", F.lit(True)), ["brand", "product_id"], "left")
            .select("product_id", F.col("brand").alias("brand_id"), "unit_cost", source.alias("recipe_source")))


def brand_unit_cost_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return brand_unit_cost(t.recipe_line, t.product)


def semi_finished_allocation(recipe_line: DataFrame, product: DataFrame) -> DataFrame:
    """Cost of the semi-finished products in each dish, dealt out to their raw materials by cost share.

    A semi-finished product is made by its lowest eligible recipe.  That recipe
    is exploded as a product of its own, under its negated recipe id."""
    types = product.select("product_id", "product_type")
    lines = recipe_lines(recipe_line)
    lines = lines.where(is_eligible(lines))
    batches = current_recipe_of(recipe_line).select(F.col("product_id").alias("ingredient_id"), F.col("recipe_id").alias("batch_id"))
    alone = recipe_line.join(batches.select(F.col("batch_id").alias("recipe_id")), "recipe_id", "left_semi").withColumn("product_id", -F.col("recipe_id"))
    materials = (explode_bom(recipe_line.unionByName(alone), product).where(F.col("root_product_id") < 0)
                 .groupBy((-F.col("root_product_id")).alias("batch_id"), F.col("ingredient_id").alias("material_id"))
                 .agg(F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("cost")))
    materials = materials.withColumn("batch_cost", F.sum("cost").over(Window.partitionBy("batch_id")))
    yields = recipe_headers(recipe_line).select(F.col("recipe_id").alias("batch_id"), F.col("yield_quantity").cast("double").alias("batch_yield"))
    dishes = (lines.join(types.where(F.col("product_type") == "finished"), "product_id", "left_semi")
              .join(types.where(F.col("product_type") == "semi_finished").select(F.col("product_id").alias("ingredient_id")), "ingredient_id", "left_semi"))
    usable = F.when(F.col("usage_yield_rate") != 0, F.col("usage_yield_rate")).otherwise(1).cast("double")
    rows = dishes.join(batches, "ingredient_id").join(yields, "batch_id").join(materials, "batch_id")
    known = (F.col("batch_yield") != 0) & (F.col("batch_cost") != 0)
    rows = rows.withColumn("base_cost", F.when(known, F.col("quantity").cast("double") / F.col("batch_yield") * F.col("batch_cost") / usable))
    rows = rows.withColumn("cost_share", F.when(known, F.col("cost") / F.col("batch_cost")))
    return rows.select("recipe_id", "line_no", "material_id", "base_cost", "cost_share", (F.col("base_cost") * F.col("cost_share")).alias("allocated_cost"))


def semi_finished_allocation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return semi_finished_allocation(t.recipe_line, t.dim("product"))

# Products on a cycle of current approved recipe edges with the shortest
# cycle length; a shortest cycle has at most as many edges as the graph.
BOM_CYCLE_REPORT_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT product_id AS src, ingredient_id AS dst FROM recipe_line
  WHERE is_current AND status = 'approved' AND line_no IS NOT NULL AND ingredient_id IS NOT NULL
),
walk(src, node, len) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT w.src, e.dst, w.len + 1 FROM walk w JOIN edges e ON e.src = w.node
  WHERE w.node <> w.src AND w.len < (SELECT count(*) FROM edges)
)
SELECT src AS product_id, CAST(min(len) AS INTEGER) AS cycle_length FROM walk WHERE node = src GROUP BY src
"""

# Share of each line in its recipe's cost (line price, else the ingredient's standard cost).
COST_PERCENTAGE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM recipe_line WHERE line_no IS NOT NULL),
costed AS (
  SELECT l.recipe_id, l.line_no,
         CAST(round(l.quantity * COALESCE(l.unit_price, CAST(p.current_cost AS DECIMAL(18,6)))
                    / CASE WHEN l.usage_yield_rate IS NULL OR l.usage_yield_rate = 0 THEN 1 ELSE l.usage_yield_rate END,
                    6) AS DOUBLE) AS cost
  FROM lines l LEFT JOIN product p ON p.product_id = l.ingredient_id
)
SELECT recipe_id, line_no, round(cost / NULLIF(sum(cost) OVER (PARTITION BY recipe_id), 0) * 100, 2) AS cost_percentage
FROM costed
"""

RECIPE_COST_FULL_SQL = ("WITH " + MENU_COST_CTES.split("eligible AS")[0].rstrip().rstrip(",") + """,
std AS (
    SELECT recipe_id, CAST(round(CAST(COALESCE(sum(line_cost), 0) AS DECIMAL(38,8)), 2) AS DECIMAL(20,2)) AS total_cost
    FROM line_cost GROUP BY recipe_id
),
heads AS (SELECT DISTINCT recipe_id, product_id, version, brand_id, is_current, yield_quantity, status FROM recipe_line)
SELECT h.recipe_id, h.product_id, h.version, h.brand_id, h.is_current, h.yield_quantity,
       COALESCE(s.total_cost, CAST(0 AS DECIMAL(20,2))) AS total_cost,
       CASE WHEN h.yield_quantity > 0
            THEN round(CAST(COALESCE(s.total_cost, 0) AS DOUBLE) / CAST(h.yield_quantity AS DOUBLE), 4) END AS unit_cost
FROM heads h LEFT JOIN std s ON s.recipe_id = h.recipe_id
WHERE h.status = 'approved'
""")

RECIPE_COST_CHECK_SQL = "WITH RECURSIVE " + MENU_COST_CTES + """,
direct AS (
    SELECT parent_id AS product_id, count(*) AS item_count, sum(line_cost) AS direct_cost FROM eligible GROUP BY 1
)
SELECT d.product_id, d.item_count, d.direct_cost, u.unit_cost AS exploded_cost, d.direct_cost - u.unit_cost AS difference
FROM direct d JOIN product p ON p.product_id = d.product_id AND p.product_type = 'finished'
JOIN unit_cost u ON u.product_id = d.product_id
"""
