"""Scoped access and cost protection.

Access scopes (global, brand, store) are resolved with one equi-join against
a scope table derived from the stores, instead of a disjunctive join that
Spark would run as a nested loop.  Product costs are protected with AES under
a key read from the Spark configuration, and shown to roles either as an
amount or as a band.
"""

from __future__ import annotations

import base64
import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensa.functions.rules import cost_band
from mensa.plans.orders import latest_orders
from mensa.plans.recipes import MENU_COST_CTES, line_costs, unit_cost_table
from mensa.session import CIPHER_KEY_CONF, is_local, new_output_path
from mensa.sources.tables import Tables

# Roles allowed to see cost amounts.
COST_VIEWER_ROLES = ("finance", "store_manager", "chef")


def effective_roles(staff_role: DataFrame, as_of: str) -> DataFrame:
    day = F.lit(as_of).cast("date")
    rows = staff_role.where(F.coalesce("is_active", F.lit(False)) & (F.col("effective_date") <= day)
                            & (F.col("expiry_date").isNull() | (F.col("expiry_date") >= day)))
    return rows.select("employee_id", "role_code", "scope_type", "scope_id").distinct()


def scope_table(store: DataFrame) -> DataFrame:
    """Every (scope_type, scope_id) that grants sight of each active store."""
    active = store.where(F.coalesce("is_active", F.lit(False)))
    return active.select("store_id", F.explode(F.array(
        F.struct(F.lit("global").alias("scope_type"), F.lit(None).cast("bigint").alias("scope_id")),
        F.struct(F.lit("brand").alias("scope_type"), F.col("brand_id").alias("scope_id")),
        F.struct(F.lit("store").alias("scope_type"), F.col("store_id").alias("scope_id")),
    )).alias("s")).select("s.scope_type", "s.scope_id", "store_id").where(
        (F.col("scope_type") == "global") | F.col("scope_id").isNotNull())


def accessible_stores(staff_role: DataFrame, store: DataFrame) -> DataFrame:
    """Stores visible to each employee through active assignments (dates ignored)."""
    grants = (staff_role.where(F.coalesce("is_active", F.lit(False)))
              .select("employee_id", "scope_type",
                      F.when(F.col("scope_type") != "global", F.col("scope_id")).alias("scope_id")))
    scopes = scope_table(store)
    cond = (grants["scope_type"] == scopes["scope_type"]) & grants["scope_id"].eqNullSafe(scopes["scope_id"])
    return grants.join(scopes, cond).select("employee_id", "store_id").distinct()


def row_level_filter(fact: DataFrame, visible: DataFrame) -> DataFrame:
    """Rows of ``fact`` whose store is among ``visible`` stores."""
    return fact.join(visible.select("store_id").distinct(), "store_id", "left_semi")


def default_role_permissions(spark: SparkSession, roles: DataFrame) -> DataFrame:
    """Permissions every role holds when no permission table is given: all
    roles see sales of their stores, cost-viewer roles also see costs."""
    viewers = F.array(*[F.lit(r) for r in COST_VIEWER_ROLES])
    codes = roles.select("role_code").distinct()
    return codes.select("role_code", F.explode(F.when(
        F.array_contains(viewers, F.col("role_code")), F.array(F.lit("view_sales"), F.lit("view_cost")))
        .otherwise(F.array(F.lit("view_sales")))).alias("permission_code"))


def effective_permissions(staff_role: DataFrame, store: DataFrame, role_permission: DataFrame,
                          as_of: str) -> DataFrame:
    """Permissions in force on ``as_of`` per employee and store.

    An active assignment counts from its effective date (open when null) to
    its expiry date (open when null).  A global assignment grants the
    permission at every active store and at chain level (store_id null); a
    store assignment at that store.  Brand assignments grant no permission
    here, as in the single-permission check this table replaces."""
    day = F.lit(as_of).cast("date")
    grants = staff_role.where(F.coalesce("is_active", F.lit(False))
                              & (F.col("effective_date").isNull() | (F.col("effective_date") <= day))
                              & (F.col("expiry_date").isNull() | (F.col("expiry_date") >= day))
                              & F.col("scope_type").isin("global", "store"))
    # The permission table has one row per (role, permission): a
    # configuration list, not data that grows with the business.
    held = (grants.select("employee_id", "role_code", "scope_type",
                          F.when(F.col("scope_type") == "store", F.col("scope_id")).alias("scope_id"))
            .join(F.broadcast(role_permission.select("role_code", "permission_code").distinct()), "role_code"))
    stores = store.where(F.coalesce("is_active", F.lit(False))).select("store_id")
    targets = stores.select(F.lit("global").alias("scope_type"), F.lit(None).cast("bigint").alias("scope_id"),
                            "store_id").unionByName(
        stores.select(F.lit("store").alias("scope_type"), F.col("store_id").alias("scope_id"), "store_id"))
    targets = targets.unionByName(store.sparkSession.createDataFrame(
        [("global", None, None)], "scope_type string, scope_id bigint, store_id bigint"))
    cond = (held["scope_type"] == targets["scope_type"]) & held["scope_id"].eqNullSafe(targets["scope_id"])
    return held.join(targets, cond).select("employee_id", "permission_code", targets["store_id"]).distinct()


def protect_recipe_prices(spark: SparkSession, recipe_line: DataFrame, key: str) -> DataFrame:
    """Recipe lines with the line unit price encrypted, written once and read back."""
    path = new_output_path(spark, "recipe_line_protected")
    encrypt_columns(recipe_line, ["unit_price"], key).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def recipe_item_cost_full(protected_lines: DataFrame, product: DataFrame, key: str) -> DataFrame:
    """Lines of approved recipes with the unit price decrypted (null for a
    wrong key) and the line cost it gives (see ``line_costs``)."""
    lines = protected_lines.withColumn("unit_price", decrypt_column("unit_price", key, "decimal(18,6)"))
    costed = line_costs(lines, product).where(F.col("status") == "approved")
    return costed.select("recipe_id", "line_no", "product_id", "brand_id", "is_current", "ingredient_id",
                         "quantity", F.col("price").alias("unit_price"), "price_source", "line_cost")


def area_manager(staff_role: DataFrame) -> DataFrame:
    return staff_role.where(F.col("role_code") == "area_manager").agg(F.min("employee_id").alias("employee_id"))


def saleable_costs(product: DataFrame, unit_cost: DataFrame) -> DataFrame:
    """Active saleable products with their recipe cost (null without recipe)."""
    rows = product.where(F.coalesce("is_active", F.lit(False)) & F.coalesce("is_saleable", F.lit(False)))
    uc = unit_cost.select("product_id", F.when(F.col("has_recipe"), F.col("unit_cost")).alias("cost"))
    return rows.join(uc, "product_id", "left")


def product_cost_full(costs: DataFrame) -> DataFrame:
    margin = F.when(F.col("cost").isNotNull() & (F.col("selling_price") > 0),
                    F.round((F.col("selling_price").cast("double") - F.col("cost"))
                            / F.col("selling_price").cast("double") * 100, 2))
    return costs.select("product_id", "selling_price", "cost", margin.alias("margin_rate"))


def product_cost_masked(costs: DataFrame) -> DataFrame:
    return costs.select("product_id", "selling_price", cost_band(F.col("cost")).alias("cost_band"))


def product_cost_display(costs: DataFrame, staff_role: DataFrame) -> DataFrame:
    """Cost text per role and product: amount for cost viewers, else the band."""
    roles = staff_role.select(F.array_sort(F.collect_set("role_code"))).scalar()
    rows = costs.select("product_id", "cost", F.explode(roles).alias("role_code"))
    amount = F.format_string("%.2f", F.round(F.col("cost"), 2))
    text = F.when(F.col("role_code").isin(*COST_VIEWER_ROLES) & F.col("cost").isNotNull(), amount) \
        .otherwise(cost_band(F.col("cost")))
    return rows.select("role_code", "product_id", text.alias("cost_text"))


def _key_bytes(key: str) -> Column:
    """32-byte AES key derived from the configured passphrase."""
    return F.unhex(F.sha2(F.lit(key), 256))


def cipher_key(spark: SparkSession) -> str:
    """The cost key from ``spark.mensa.cost.secret.key``.

    A session without one gets a random key for its lifetime.  What it protects
    can't be read by later sessions, so a cluster session is warned."""
    key = spark.conf.get(CIPHER_KEY_CONF, None)
    if not key:
        if not is_local(spark):
            warnings.warn(f"{CIPHER_KEY_CONF} is not set: only this session can read the cost columns that it protects", stacklevel=2)
        key = base64.b64encode(os.urandom(32)).decode()
        spark.conf.set(CIPHER_KEY_CONF, key)
    return key


def encrypt_columns(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Replace each column by its AES-GCM ciphertext; null stays null."""
    return df.withColumns({c: F.when(F.col(c).isNotNull(),
                                     F.aes_encrypt(F.col(c).cast("string").cast("binary"), _key_bytes(key)))
                           for c in columns})


def decrypt_column(col: str, key: str, data_type: str) -> Column:
    """Decrypted value, null for null, a wrong key or damaged data."""
    return F.try_aes_decrypt(F.col(col), _key_bytes(key)).cast("string").cast(data_type)


def protect_cost_columns(spark: SparkSession, product: DataFrame) -> DataFrame:
    key = cipher_key(spark)
    path = new_output_path(spark, "product_protected")
    encrypt_columns(product, ["current_cost"], key).write.mode("error").parquet(path)
    protected = spark.read.parquet(path)
    wrong = key + "-other"
    restored = decrypt_column("current_cost", key, "decimal(10,4)")
    return protected.select(
        "product_id", restored.alias("restored_cost"),
        decrypt_column("current_cost", wrong, "decimal(10,4)").alias("wrong_key_cost")).withColumn(
        "cost_band", cost_band(F.col("restored_cost")))


# --------------------------------------------------------------------------
# jobs over a data folder


def effective_permissions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    roles = t.staff_role
    return effective_permissions(roles, t.dim("store"), default_role_permissions(spark, roles), "2025-06-30")


def recipe_item_cost_full_job(spark: SparkSession, root: str) -> DataFrame:
    """Protects the line prices of the recipe table, then shows approved
    recipe items with the prices decrypted for a privileged reader."""
    t = Tables(spark, root)
    key = cipher_key(spark)
    return recipe_item_cost_full(protect_recipe_prices(spark, t.recipe_line, key), t.dim("product"), key)


def effective_roles_job(spark: SparkSession, root: str) -> DataFrame:
    return effective_roles(Tables(spark, root).staff_role, "2025-06-30")


def accessible_stores_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return accessible_stores(t.staff_role, t.dim("store"))


def row_level_sales_filter_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    visible = accessible_stores(t.staff_role, t.dim("store")).join(area_manager(t.staff_role), "employee_id")
    orders = latest_orders(t.sales_order, ("order_id", "store_id", "order_datetime", "exported_at"))
    return row_level_filter(orders, visible).select("order_id", "store_id", "order_datetime")


def product_cost_full_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_cost_full(saleable_costs(t.product, unit_cost_table(t)))


def product_cost_masked_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_cost_masked(saleable_costs(t.product, unit_cost_table(t)))


def product_cost_display_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_cost_display(saleable_costs(t.product, unit_cost_table(t)), t.staff_role)


def protect_cost_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return protect_cost_columns(spark, Tables(spark, root).product)


# Role assignments in force on 2025-06-30.
EFFECTIVE_ROLES_SQL = """
SELECT DISTINCT employee_id, role_code, scope_type, scope_id FROM staff_role
WHERE is_active AND effective_date <= DATE '2025-06-30' AND (expiry_date IS NULL OR expiry_date >= DATE '2025-06-30')
"""

# Stores visible per employee through active global, brand or store assignments.
ACCESSIBLE_STORES_SQL = """
SELECT DISTINCT r.employee_id, s.store_id
FROM staff_role r JOIN store s ON s.is_active AND (
     r.scope_type = 'global'
  OR (r.scope_type = 'brand' AND s.brand_id = r.scope_id)
  OR (r.scope_type = 'store' AND s.store_id = r.scope_id))
WHERE r.is_active
"""


def _with_unit_cost(body: str) -> str:
    return "WITH RECURSIVE " + MENU_COST_CTES + """,
costs AS (
    SELECT p.product_id, p.selling_price, CASE WHEN u.has_recipe THEN u.unit_cost END AS cost
    FROM product p LEFT JOIN unit_cost u ON u.product_id = p.product_id
    WHERE p.is_active AND p.is_saleable
)
""" + body


PRODUCT_COST_FULL_SQL = _with_unit_cost("""
SELECT product_id, selling_price, cost,
       CASE WHEN cost IS NOT NULL AND selling_price > 0
            THEN round((CAST(selling_price AS DOUBLE) - cost) / CAST(selling_price AS DOUBLE) * 100, 2) END AS margin_rate
FROM costs
""")

PRODUCT_COST_MASKED_SQL = _with_unit_cost("""
SELECT product_id, selling_price,
       CASE WHEN cost IS NULL THEN 'not set' WHEN cost < 10 THEN '<10' WHEN cost < 30 THEN '10-30'
            WHEN cost < 50 THEN '30-50' WHEN cost < 100 THEN '50-100' WHEN cost < 200 THEN '100-200'
            ELSE '>200' END AS cost_band
FROM costs
""")

# Latest order versions of the stores the lowest-id area manager may see.
ROW_LEVEL_SALES_FILTER_SQL = "WITH visible AS (" + ACCESSIBLE_STORES_SQL + """)
SELECT o.order_id, o.store_id, o.order_datetime
FROM (SELECT * FROM sales_order QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1) o
WHERE o.store_id IN (SELECT store_id FROM visible WHERE employee_id =
                     (SELECT min(employee_id) FROM staff_role WHERE role_code = 'area_manager'))
"""

PRODUCT_COST_DISPLAY_SQL = _with_unit_cost("""
SELECT r.role_code, c.product_id,
       CASE WHEN r.role_code IN ('finance', 'store_manager', 'chef') AND c.cost IS NOT NULL THEN printf('%.2f', round(c.cost, 2))
            WHEN c.cost IS NULL THEN 'not set' WHEN c.cost < 10 THEN '<10' WHEN c.cost < 30 THEN '10-30'
            WHEN c.cost < 50 THEN '30-50' WHEN c.cost < 100 THEN '50-100' WHEN c.cost < 200 THEN '100-200'
            ELSE '>200' END AS cost_text
FROM costs c, (SELECT DISTINCT role_code FROM staff_role) r
""")

# Permissions on 2025-06-30 with the default grants: every role sees sales,
# cost-viewer roles also see costs; global grants apply at every active store
# and at chain level (null store), store grants at their store.
EFFECTIVE_PERMISSIONS_SQL = """
WITH grants AS (
    SELECT employee_id, role_code, scope_type, scope_id FROM staff_role
    WHERE is_active AND (effective_date IS NULL OR effective_date <= DATE '2025-06-30')
      AND (expiry_date IS NULL OR expiry_date >= DATE '2025-06-30') AND scope_type IN ('global', 'store')
),
perms AS (
    SELECT DISTINCT role_code, 'view_sales' AS permission_code FROM staff_role
    UNION ALL
    SELECT DISTINCT role_code, 'view_cost' FROM staff_role WHERE role_code IN ('finance', 'store_manager', 'chef')
),
targets AS (
    SELECT 'global' AS scope_type, CAST(NULL AS BIGINT) AS scope_id, store_id FROM store WHERE is_active
    UNION ALL SELECT 'store', store_id, store_id FROM store WHERE is_active
    UNION ALL SELECT 'global', NULL, NULL
)
SELECT DISTINCT g.employee_id, p.permission_code, t.store_id
FROM grants g JOIN perms p ON p.role_code = g.role_code
JOIN targets t ON t.scope_type = g.scope_type AND (g.scope_type = 'global' OR t.scope_id = g.scope_id)
"""

RECIPE_ITEM_COST_FULL_SQL = ("WITH " + MENU_COST_CTES.split("eligible AS")[0].rstrip().rstrip(",") + """
SELECT recipe_id, line_no, product_id, brand_id, is_current, ingredient_id, quantity, price AS unit_price, price_source,
       line_cost
FROM line_cost WHERE status = 'approved'
""")
