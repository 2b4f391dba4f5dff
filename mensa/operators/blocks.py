"""Block-structured sheets: a value written once on the first row of a block
(a product name above its ingredient lines) is carried down the block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mensa.operators.scan import carry_forward

# Rows of a sheet that one task takes.
ROWS_AT_ONCE = 10_000


def forward_fill_blocks(df: DataFrame, sheet_keys: Sequence[str], row_order: str, block_col: str,
                        skip: F.Column | None = None) -> DataFrame:
    """Carry ``block_col`` down to the following rows of the same sheet, drop
    rows matched by ``skip`` (titles, price or total lines), number the rows
    of each block (``seq``) and flag the first one (``is_first``).

    ``row_order`` is the row's number in its sheet.  A long sheet is cut into
    stretches of ``ROWS_AT_ONCE`` rows, so no task takes all of it."""
    filled = carry_forward(df, sheet_keys, [row_order], [block_col], F.floor(F.col(row_order) / ROWS_AT_ONCE))
    if skip is not None:
        filled = filled.where(~F.coalesce(skip, F.lit(False)))
    filled = filled.where(F.col(block_col).isNotNull())
    seq = F.row_number().over(Window.partitionBy(*sheet_keys, block_col).orderBy(row_order))
    return filled.withColumn("seq", seq).withColumn("is_first", F.col("seq") == 1)
