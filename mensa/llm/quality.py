"""Quality scores from a sparse set of readable rules.

Each text is described by a few statistics, all built-in column expressions.
Shallow trees fitted to labelled texts suggest rules: every path from a root
to a node is a conjunction of limits on statistics.  A logistic regression
with a lasso penalty then keeps the few rules that matter and weighs them.
The result is one column expression, so scoring is an ordinary projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mensa.operators.stage import stage

TREES, DEPTH = 10, 4
PENALTY = 0.001

STATISTICS = ("chars", "upper_share", "sign_share", "digit_share", "word_chars", "repeat_share")


def statistics(text: Column) -> Column:
    """Struct with the ``STATISTICS`` of a text; null counts as empty, and shares of nothing are 0."""
    text = F.coalesce(text, F.lit(""))
    removed = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    repeats = F.length(text) - F.length(F.regexp_replace(text, r"(?<!\S)(\S++)(?:\s\1(?!\S))++", "$1"))
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    counted = F.struct(F.length(text).alias("n"), removed(r"\p{Lu}++").alias("lower"),
                       removed(r"[\p{L}\p{N}\s]++").alias("signs"), removed(r"[0-9]++").alias("no_digits"), removed(r"\s++").alias("solid"),
                       F.size(F.split(text, " ")).alias("words"), repeats.alias("repeats"))
    # The lambda gives the counts a name, so that each is taken once.
    return F.transform(F.array(counted), lambda c: F.struct(
        F.log1p(c["n"].cast("double")).alias("chars"), share(c["n"] - c["lower"], c["n"]).alias("upper_share"), share(c["signs"], c["n"]).alias("sign_share"),
        share(c["n"] - c["no_digits"], c["n"]).alias("digit_share"), share(c["solid"], c["words"]).alias("word_chars"),
        share(c["repeats"], c["n"]).alias("repeat_share")))[0]


@dataclass(frozen=True)
class Limit:
    """``statistic <= value``, or ``>`` where ``above``."""

    statistic: str
    above: bool
    value: float

    def holds(self, stats: Column) -> Column:
        column = stats[self.statistic]
        return column > F.lit(self.value) if self.above else column <= F.lit(self.value)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions of limits; an empty one gives every text its base score."""

    rules: tuple[tuple[frozenset[Limit], float], ...]
    intercept: float

    def score(self, stats: Column) -> Column:
        total = reduce(lambda a, b: a + b, (F.when(conjunction(rule, stats), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def conjunction(rule: frozenset[Limit], stats: Column) -> Column:
    ordered = sorted(rule, key=lambda x: (x.statistic, x.above, x.value))
    return reduce(lambda a, b: a & b, (limit.holds(stats) for limit in ordered))


def paths(node, above: frozenset[Limit] = frozenset()) -> list[frozenset[Limit]]:
    """Every path of a fitted tree that leads from its root to another node."""
    out = [above] if above else []
    if node.numDescendants() > 0:
        split = node.split()
        name, value = STATISTICS[split.featureIndex()], float(split.threshold())
        out += paths(node.leftChild(), tightened(above, Limit(name, False, value)))
        out += paths(node.rightChild(), tightened(above, Limit(name, True, value)))
    return out


def tightened(rule: frozenset[Limit], limit: Limit) -> frozenset[Limit]:
    """A rule with one more limit; of limits on the same side the last, tighter one counts."""
    return frozenset(x for x in rule if (x.statistic, x.above) != (limit.statistic, limit.above)) | {limit}


def fit(labelled: DataFrame) -> RuleEnsemble:
    """Learn from rows with ``stats`` and ``quality`` (0 or 1)."""
    counts = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return RuleEnsemble((), 4.0 if counts.get(1) else -4.0)
    rows = labelled.select(F.col("quality").cast("double").alias("label"), "stats", *[F.col("stats")[s].alias(s) for s in STATISTICS])
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=7).fit(vectors)
    found = {path for tree in forest.trees for path in paths(tree._java_obj.rootNode())}
    # A rule and its opposite say the same, and one limit per rule is enough for short ones.
    rules = sorted(found, key=lambda r: (len(r), sorted((x.statistic, x.above, x.value) for x in r)))
    rules = [r for r in rules if len(r) > 1 or not next(iter(r)).above]
    if not rules:
        share = counts.get(1, 0) / sum(counts.values())
        return RuleEnsemble((), share - 0.5)
    holds = [conjunction(r, F.col("stats")).cast("double").alias(f"rule_{i}") for i, r in enumerate(rules)]
    table = VectorAssembler(inputCols=[f"rule_{i}" for i in range(len(rules))], outputCol="features").transform(rows.select("label", *holds))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=30, standardization=False).fit(table.select("label", "features"))
    weighed = tuple((r, float(w)) for r, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6)
    return RuleEnsemble(weighed, float(lasso.intercept))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, learnt from the documents that ``labels`` names.

    Repeated rows are scored each; rows without a usable label don't teach;
    an empty table gives an empty result.
    """
    described = stage(documents.select("doc_id", statistics(F.col("text")).alias("stats")), "text-statistics")
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return described.select("doc_id", fit(stage(described.join(known, "doc_id"), "labelled-statistics")).score(F.col("stats")).alias("score"))


