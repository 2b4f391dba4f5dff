"""Finding spans of characters with column expressions only.

Spark can return the matches of a pattern and the pieces between them, but not
where they are.  Walking through pieces and matches in turn gives the places.
Positions count characters from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, rank: int, end: int, kind: string, score: double>"
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Rule:
    """What one kind of span looks like.

    ``pattern`` proposes matches, leftmost first and without overlap, ``valid``
    confirms or drops them, and ``hint`` is a cheap test that a text must pass
    before the pattern is tried.  ``context`` holds words that raise the score
    when one stands shortly before the span.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    hint: Callable[[Column], Column] = lambda text: text.isNotNull()
    score: float = 0.5
    context: str = ""


def find(text: Column, rule: Rule, rank: int) -> Column:
    """Array of ``SPAN`` with the confirmed matches of one rule."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))

    def walk(done: Column, piece: Column) -> Column:
        before, match = piece["before"], piece["match"]
        start = done["at"] + F.length(before)
        end = start + F.length(match)
        score = F.lit(rule.score)
        if rule.context:
            near = F.lower(F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(rule.context)
            score = F.when(near, (1 + score) / 2).otherwise(score)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"), score.alias("score"))
        found = F.when(match.isNotNull() & rule.valid(match), F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(F.coalesce(end, start).alias("at"), found.alias("found"))

    nothing = F.array().cast(f"array<{SPAN}>")
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("found")), walk, lambda done: done["found"])
    return F.when(rule.hint(text), walked).otherwise(nothing)


def find_all(text: Column, rules: Sequence[Rule]) -> Column:
    """The spans of all rules, by start and then in the order of the rules; null counts as empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[find(text, rule, rank) for rank, rule in enumerate(rules)]))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
