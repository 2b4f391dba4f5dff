"""Readers for the raw operational tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Readers are
lazy: Catalyst prunes the columns and pushes the filters of whatever job uses
them into the scan.  Row counts of the small master tables are taken once per
``Tables`` instance and used to decide, with a proven bound, whether a side
of a join may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Master tables whose size does not grow with the number of stores or sales.
MASTER_TABLES = ("product", "recipe_line", "product_sku", "price_threshold", "store", "staff_role")

# Every operational table the jobs read.
ALL_TABLES = (
    "product", "recipe_line", "product_sku", "price_threshold", "store", "staff_role",
    "sales_order", "sales_order_item", "sales_detail", "inventory_transaction",
    "store_purchase_price", "platform_daily_export",
)

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
# Largest estimated size of a broadcast side; a session may lower or raise it
# with ``spark.mensa.broadcast.maxBytes``.
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024
BROADCAST_BYTES_CONF = "spark.mensa.broadcast.maxBytes"

# Row counts of master tables, per application and file snapshot.
_ROW_COUNTS: dict[tuple, int] = {}


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.format(self.fmt).load(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    def fingerprint(self, *names: str) -> tuple:
        """Sizes and modification times of the tables' files, to tell snapshots apart."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        out = []
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            fs = path.getFileSystem(conf)
            summary = fs.getContentSummary(path)
            status = fs.getFileStatus(path)
            out.append((name, summary.getLength(), summary.getFileCount(), status.getModificationTime()))
        return tuple(out)

    def row_count(self, name: str) -> int:
        """Rows of a table, counted once per application and file snapshot."""
        if name not in self._counts:
            key = (self.spark.sparkContext.applicationId, self.path(name), self.fingerprint(name))
            if key not in _ROW_COUNTS:
                _ROW_COUNTS[key] = self.read(name).count()
            self._counts[name] = _ROW_COUNTS[key]
        return self._counts[name]

    def dim(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """A master table (or a frame with at most as many rows as it) marked
        for broadcast when its row count is within the broadcast limit."""
        frame = self.read(name) if df is None else df
        return bounded_broadcast(frame, self.row_count(name))


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """``rows`` times Spark's per-row size estimate of ``df``'s columns."""
    return rows * int(df._jdf.schema().defaultSize())


def bounded_broadcast(df: DataFrame, bound_rows: int) -> DataFrame:
    """Broadcast ``df`` only when a known upper bound on its rows is small
    and those rows, at the schema's estimated width, fit the byte limit;
    otherwise leave the join to a shuffle."""
    limit = int(df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(BROADCAST_BYTE_LIMIT)))
    if bound_rows <= BROADCAST_ROW_LIMIT and estimated_bytes(df, bound_rows) <= limit:
        return F.broadcast(df)
    return df
