"""Named Parquet tables below one root folder.

Every job takes the folder that holds its input tables, one Parquet dataset per
table named ``<table>.parquet``.  Reads are lazy: Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table from ``root``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the named tables of one root folder.

    ``laid_out`` maps table names to catalog tables that hold the same rows in
    a better layout (for example bucketed on a join key); those are read from
    the catalog instead of the folder.  A ``Tables`` can be passed wherever a
    job takes its root folder.
    """

    def __new__(cls, spark: SparkSession, root: "str | Tables", laid_out: dict[str, str] | None = None):
        if isinstance(root, Tables) and not laid_out:
            return root
        return super().__new__(cls)

    def __init__(self, spark: SparkSession, root: "str | Tables",
                 laid_out: dict[str, str] | None = None):
        if isinstance(root, Tables):
            if not laid_out:
                return
            laid_out = {**root.laid_out, **laid_out}
            root = root.root
        self.spark = spark
        self.root = root
        self.laid_out = dict(laid_out or {})
        self.frames: dict[str, DataFrame] = {}
        ensure_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("laid_out", "root", "spark", "frames"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame; its files are listed once per ``Tables``."""
        if name not in self.frames:
            if name in self.laid_out:
                self.frames[name] = self.spark.table(self.laid_out[name])
            else:
                self.frames[name] = read_table(self.spark, self.root, name)
        return self.frames[name]


def register_views(views: dict[str, DataFrame]) -> None:
    """Name DataFrames as temporary views so SQL can read them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
