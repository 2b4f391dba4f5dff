"""Column rules shared by the jobs.

Each rule is a function from Columns to a Column built only from Spark's
built-in expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# --------------------------------------------------------------------------
# arithmetic


def nonzero(col: Column) -> Column:
    """The value, or null when it is 0 (SQL ``nullif(x, 0)``)."""
    return F.when(col != 0, col)


def positive(col: Column) -> Column:
    """The value when it is > 0, else null."""
    return F.when(col > 0, col)


def dbl(col: Column) -> Column:
    return col.cast("double")


def pct(num: Column, den: Column, scale: int | None = 2) -> Column:
    """``num / den * 100`` in double precision, null on a 0 or null denominator,
    rounded half away from zero to ``scale`` digits (``None`` keeps it exact)."""
    value = dbl(num) / nonzero(dbl(den)) * 100.0
    return F.round(value, scale) if scale is not None else value


def ratio(num: Column, den: Column, scale: int | None = 2) -> Column:
    """``num / den`` in double precision, null on a 0 or null denominator."""
    value = dbl(num) / nonzero(dbl(den))
    return F.round(value, scale) if scale is not None else value


def money(col: Column, precision: int = 20) -> Column:
    """Amount rounded half away from zero to cents, as DECIMAL(precision, 2)."""
    return F.round(col, 2).cast(f"decimal({precision},2)")


def line_cost(quantity: Column, unit_cost: Column) -> Column:
    """quantity x unit cost rounded half away from zero to cents, once.

    The product is taken in decimal and is exact: the double unit cost
    converts through its shortest decimal form, so 20 x 11.43525 is 228.705
    and rounds to 228.71, and 1 x 1.0049996 rounds to 1.00."""
    return F.round(quantity.cast("decimal(12,2)") * unit_cost.cast("decimal(24,12)"), 2).cast("decimal(20,2)")


def clean_status(col: Column) -> Column:
    return F.lower(F.trim(col))


def is_completed(status: Column) -> Column:
    return F.coalesce(clean_status(status) == F.lit("completed"), F.lit(False))


def order_type(label: Column) -> Column:
    """Order type from the till label: exact labels after trimming, default dine_in."""
    t = F.trim(label)
    return (F.when(t == "堂食", "dine_in")
            .when(t == "外卖", "delivery")
            .when(t.isin("外带", "自取"), "takeout")
            .otherwise("dine_in"))


def sales_channel(label: Column) -> Column:
    """Sales channel by substring of the lower-cased label, default store."""
    t = F.lower(label)

    def c(s: str) -> Column:
        return F.coalesce(t.contains(s), F.lit(False))

    return (F.when(c("美团") | c("meituan"), "meituan")
            .when(c("抖音") | c("douyin"), "douyin")
            .when(c("饿了么") | c("eleme"), "eleme")
            .otherwise("store"))


def platform_type(label: Column) -> Column:
    """Group-buy platform by Chinese label substring, null when none."""
    def c(s: str) -> Column:
        return F.coalesce(label.contains(s), F.lit(False))

    return (F.when(c("美团"), "meituan")
            .when(c("抖音"), "douyin")
            .when(c("饿了么"), "eleme")
            .when(c("大众点评"), "dianping"))


def payment_method(label: Column) -> Column:
    """Payment method by ordered substring of the lower-cased label; null stays null."""
    t = F.lower(label)
    return (F.when(label.isNull(), F.lit(None).cast("string"))
            .when(t.contains("现金") | t.contains("cash"), "cash")
            .when(t.contains("微信") | t.contains("wechat"), "wechat")
            .when(t.contains("支付宝") | t.contains("alipay"), "alipay")
            .when(t.contains("刷卡") | t.contains("card"), "card")
            .when(t.contains("会员") | t.contains("member"), "member_balance")
            .otherwise("other"))


# Default commission rate of each group-buy platform type.
PLATFORM_COMMISSION = {"meituan": 0.08, "dianping": 0.08, "douyin": 0.06, "eleme": 0.18}


def commission_rate(platform: Column) -> Column:
    expr = None
    for name, rate in PLATFORM_COMMISSION.items():
        expr = (F.when(platform == name, F.lit(rate)) if expr is None
                else expr.when(platform == name, F.lit(rate)))
    return expr.cast("decimal(5,4)")


def dining_minutes(seat: Column, leave: Column) -> Column:
    """Seat-to-leave minutes rounded half up; null when either time is missing."""
    seconds = F.unix_micros(leave.cast("timestamp")) - F.unix_micros(seat.cast("timestamp"))
    return F.round(seconds.cast("decimal(20,0)") / F.lit(60_000_000), 0).cast("int")


# --------------------------------------------------------------------------
# cost and price bands


def cost_band(cost: Column) -> Column:
    """Cost band shown instead of a cost; lower bounds inclusive, 200 is '>200'."""
    return (F.when(cost.isNull(), "not set")
            .when(cost < 10, "<10")
            .when(cost < 30, "10-30")
            .when(cost < 50, "30-50")
            .when(cost < 100, "50-100")
            .when(cost < 200, "100-200")
            .otherwise(">200"))


def variance_level(rate: Column, warning_upper: Column, critical_upper: Column,
                   warning_lower: Column, critical_lower: Column) -> Column:
    """Category-aware purchase-price variance level, first matching band wins.

    Missing limits make their tests false, so only the fixed ±5 bands apply.
    """
    return (F.when(rate.isNull(), F.lit(None).cast("string"))
            .when(rate >= critical_upper, "critical")
            .when(rate >= warning_upper, "high")
            .when(rate <= critical_lower, "critical_low")
            .when(rate <= warning_lower, "low")
            .when(rate >= 5, "medium")
            .when(rate <= -5, "medium_low")
            .otherwise("normal"))


ANOMALY_LEVELS = ("critical", "high", "critical_low", "low")


def severity(level: Column) -> Column:
    return F.when(level.isin("critical", "critical_low"), 1).when(level.isin("high", "low"), 2)


def is_approved(status: Column) -> Column:
    return F.coalesce(F.lower(F.trim(status)) == "approved", F.lit(False))


# --------------------------------------------------------------------------
# product names

CHINESE_CHARACTERS = range(0x4E00, 0xA000)


@lru_cache(maxsize=1)
def simplified_script() -> tuple[str, str]:
    """Traditional characters and their simplified forms, at the same places of
    two strings: every character that Spark's ICU library converts to one other
    character which stays as it is."""
    icu = SparkSession.active().sparkContext._jvm.com.ibm.icu.text.Transliterator.getInstance("Traditional-Simplified")
    before = "".join(map(chr, CHINESE_CHARACTERS))
    after = icu.transliterate(before)
    if len(after) != len(before):
        raise RuntimeError("the script converter changed the number of characters")
    changed = {a for a, b in zip(before, after) if a != b}
    pairs = [(a, b) for a, b in zip(before, after) if a != b and b not in changed]
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def normalize_name(name: Column) -> Column:
    """Canonical name form: simplified script, half-width parentheses, no
    surrounding blanks; null becomes ''.  Applying it twice changes nothing."""
    traditional, simplified = simplified_script()
    mapped = F.translate(F.coalesce(name, F.lit("")), traditional + "（）", simplified + "()")
    return F.regexp_replace(mapped, r"^[\s　]+|[\s　]+$", "")
