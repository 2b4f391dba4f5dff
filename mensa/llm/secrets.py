"""Secrets in texts, with credentials that come in several parts.

Assignments of passwords and tokens, cloud access identifiers and long
hexadecimal runs are reported wherever they stand.  A bare key or an endpoint
says little by itself; it is reported only if a part that completes it stands
in the same scope, which is ``SCOPE_CHARS`` characters around it.

Parts are linked by an interval join on cells of that length.  A part stands in
every cell that it reaches, and each cell keeps only the outermost places of its
parts, so a text full of them makes no pairs.
All steps are column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.llm.spans import SPAN, Rule, find_all, of_kinds
from mensa.llm.text import row_key
from mensa.operators.stage import stage

SCOPE_CHARS = 400
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

ASSIGN = Rule("assign", ASSIGNMENT, lambda v: F.length(F.regexp_extract(v, ASSIGNMENT, 1)) >= 12,
              lambda t: t.rlike(r"(?i:password|passwd|secret|token|api_?key)"), 0.8)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{14,}+", lambda v: v.isNotNull(), lambda t: t.contains("AKIA"), 0.9)
HEX = Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}+", lambda v: v.isNotNull(), score=0.5)
# Weak by themselves: a mixed run as long as a cloud secret key, and an address of a service.
KEY = Rule("key", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
           lambda v: v.rlike("[a-z]") & v.rlike("[A-Z]") & v.rlike("[0-9]"), score=0.4)
ENDPOINT = Rule("endpoint", r"(?<![A-Za-z0-9])https?://[A-Za-z0-9.:-]++(?:/[A-Za-z0-9._~/-]*+)?", lambda v: v.isNotNull(), lambda t: t.contains("://"), 0.2)

RULES = (ASSIGN, ACCESS, HEX, KEY, ENDPOINT)
PLAIN_KINDS = ("assign", "access", "hex")
# Parts that complete a weak one.
COMPLETED_BY = {"key": ("access",), "endpoint": ("access", "assign")}


def confirmed(found: DataFrame) -> DataFrame:
    """``key`` and the ``linked`` weak spans that have a completing part in scope.

    ``found`` has ``key`` and all ``spans`` of each text.
    """
    spans = found.where(F.exists("spans", lambda s: s["kind"].isin(*COMPLETED_BY))).select("key", F.explode("spans").alias("s")).distinct()
    first, last = [F.floor(F.col(f"s.{side}") / SCOPE_CHARS).cast("int") for side in ("start", "end")]
    strong = sorted({k for kinds in COMPLETED_BY.values() for k in kinds})
    # The piece of a part that lies in the cell.
    piece = {"start": F.greatest(F.col("s.start"), F.col("cell") * SCOPE_CHARS), "end": F.least(F.col("s.end"), (F.col("cell") + 1) * SCOPE_CHARS)}
    places = [f(F.when(F.col("s.kind") == k, piece[side])).alias(f"{k}_{side}") for k in strong for f, side in ((F.min, "start"), (F.max, "end"))]
    cells = spans.where(F.col("s.kind").isin(*strong)).withColumn("cell", F.explode(F.sequence(first, last))).groupBy("key", "cell").agg(*places)
    weak = spans.where(F.col("s.kind").isin(*COMPLETED_BY)).withColumn("cell", F.explode(F.sequence(first - 1, last + 1)))
    near = F.lit(False)
    for kind, partners in COMPLETED_BY.items():
        for p in partners:
            # The latest part of an earlier cell and the first of a later one are the nearest.
            gap = F.when(F.col("cell") < first, F.col("s.start") - F.col(f"{p}_end")).when(F.col("cell") > last, F.col(f"{p}_start") - F.col("s.end")).otherwise(0)
            near = near | ((F.col("s.kind") == kind) & F.col(f"{p}_start").isNotNull() & (gap <= SCOPE_CHARS))
    return weak.join(cells, ["key", "cell"]).where(near).groupBy("key").agg(F.collect_set("s").alias("linked"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: kind, start, end and score of each find.

    Null texts have no spans; repeated rows have the same spans each.
    """
    found = stage(documents.select("doc_id", row_key(documents).alias("key"), find_all(F.col("text"), RULES).alias("spans")), "secret-spans")
    linked = F.coalesce(F.col("linked"), F.array().cast(f"array<{SPAN}>"))
    return found.join(confirmed(found), "key", "left").select("doc_id", F.array_sort(F.concat(of_kinds(F.col("spans"), *PLAIN_KINDS), linked)).alias("spans"))
