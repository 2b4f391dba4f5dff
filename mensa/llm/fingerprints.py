"""Document fingerprints that show where a text was edited.

A fingerprint is a hash tree.  A text has sections (parted by blank lines),
sections have paragraphs (lines), and paragraphs have phrases of up to six
words that end at punctuation.  Words of over 20 characters, such as sentences
written without blanks, are cut into pieces of that length.  Each node's digest is made of its children's,
so equal roots mean equal texts, and two trees differ only along the branches
that lead to an edit.  Phrases find themselves again after an insertion, so
the share of common phrases measures how alike two texts are.

Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECTION_END = r"\n[^\S\n]*+\n\s*+"
PHRASE = r" *+(?:[^ ]{0,19}[^ .,;:!?] ++){0,5}[^ ]{1,20}+ *+| ++"
LEAF_BITS = 24
# Rows of one block within which neighbours are looked up, and most blocks.
BLOCK_ROWS, MOST_BLOCKS = 5_000, 2_000


def fingerprint(text: Column) -> Column:
    """Struct of a text's tree: ``root``, digests of its ``paragraphs``, and short digests of its ``phrases``.

    Null counts as empty text.
    """
    text = F.coalesce(text, F.lit(""))

    def paragraph(line: Column) -> Column:
        phrases = F.transform(F.regexp_extract_all(line, F.lit(PHRASE), F.lit(0)), lambda p: F.xxhash64(p))
        return F.transform(F.array(phrases), lambda ps: F.struct(F.xxhash64(ps).alias("digest"), ps.alias("phrases")))[0]

    sections = F.transform(F.split(text, SECTION_END, -1), lambda section: F.transform(F.split(section, "\n", -1), paragraph))
    short = lambda digest: digest.bitwiseAND(F.lit((1 << LEAF_BITS) - 1)).cast("int")

    def tree(sections: Column) -> Column:
        by_section = F.transform(sections, lambda s: F.xxhash64(F.transform(s, lambda p: p["digest"])))
        paragraphs = F.flatten(sections)
        return F.struct(
            # Blank lines part sections in more than one way, so the text's length and hash join the root.
            F.xxhash64(by_section, F.length(text), text).alias("root"),
            F.transform(paragraphs, lambda p: short(p["digest"])).alias("paragraphs"),
            F.transform(F.flatten(F.transform(paragraphs, lambda p: p["phrases"])), short).alias("phrases"))

    return F.transform(F.array(sections), tree)[0]


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: twice their common phrases over all distinct phrases of either."""
    x, y = F.array_distinct(a["phrases"]), F.array_distinct(b["phrases"])
    both = F.size(x) + F.size(y)
    return F.when(a["root"] == b["root"], F.lit(1.0)).when(both == 0, F.lit(0.0)).otherwise(2.0 * F.size(F.array_intersect(x, y)) / both)


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Numbers of the paragraphs of ``b``, from 0, whose branch ``a`` doesn't have."""
    new = F.array_except(b["paragraphs"], a["paragraphs"])
    numbered = F.transform(b["paragraphs"], lambda p, i: F.when(F.array_contains(new, p), i).otherwise(F.lit(-1)))
    return F.when(a["root"] == b["root"], F.array().cast("array<int>")).otherwise(F.filter(numbered, lambda i: i >= 0))


def written(print_: Column) -> Column:
    """A fingerprint as text: root, paragraphs and phrases in hexadecimal digits."""
    width = LEAF_BITS // 4
    line = lambda digests: F.array_join(F.transform(digests, lambda d: F.lpad(F.hex(d), width, "0")), "")
    return F.concat_ws(":", F.lpad(F.hex(print_["root"]), 16, "0"), line(print_["paragraphs"]), line(print_["phrases"]))


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``print`` of every document, and those of the ``next`` one by id.

    The last document is followed by the first.  Rows that share an id follow
    each other by text; a null id comes first.  Documents are dealt into blocks
    of neighbouring ids, so no task sees them all; each block also gets the
    first document of the block after it.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63))
    rows = documents.count()
    blocks = max(1, min(MOST_BLOCKS, rows // BLOCK_ROWS))
    bounds = sorted(set(documents.select(F.col("doc_id").cast("long").alias("doc_id"))
                        .approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks))) if blocks > 1 else []
    edges = F.array(*[F.lit(int(b)) for b in bounds]).cast("array<bigint>")
    block = F.size(F.filter(edges, lambda b: b <= place))
    placed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"), block.alias("block"))
    # One row per block, so MOST_BLOCKS at most.
    first = placed.groupBy("block").agg(F.min("place").alias("place"))
    first = placed.join(F.broadcast(first), ["block", "place"]).groupBy("block").agg(F.min("text").alias("text"))
    in_order = Window.orderBy("block")
    before = F.coalesce(F.lag("block").over(in_order), F.max("block").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    guards = first.select(F.lit(None).cast(documents.schema["doc_id"].dataType).alias("doc_id"), "text", F.lit(0).cast("long").alias("place"), before.alias("block"), F.lit(True).alias("guard"))
    all_rows = placed.withColumn("guard", F.lit(False)).unionByName(guards).withColumn("print", fingerprint(F.col("text")))
    following = F.lead(F.struct("text", "print")).over(Window.partitionBy("block").orderBy("guard", "place", "text"))
    return all_rows.withColumn("next", following).where(~F.col("guard")).select("doc_id", "text", "print", "next")
