"""Strict readers for the raw tables.

Every table is read with its declared schema, never with inferred types. The
stored schema (from a Parquet footer) is compared with the declaration
first, so a table whose columns or types differ fails the job instead of being
read as nulls or with guessed types. ``load_raw_tables``, which takes in tables
from elsewhere, compares the footer of every file.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.sources.schemas import TABLES
from depotflow.sources.snapshots import root_of_table


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return stored == declared


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    got = [(f.name, f.dataType) for f in stored.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if [n for n, _ in got] != [n for n, _ in want] or not all(
            _same_type(g, w) for (_, g), (_, w) in zip(got, want)):
        raise SchemaMismatch(
            f"{name}: stored columns {[(n, t.simpleString()) for n, t in got]} do not match "
            f"declared {[(n, t.simpleString()) for n, t in want]}")


def read_table(spark: SparkSession, root: str, name: str, strict: bool = True) -> DataFrame:
    """Read one raw table with its declared schema (column pruning and filter
    pushdown still apply to whatever the caller selects). ``root`` is a folder of
    tables or a published snapshot, whose unchanged tables are read from its base.

    Stored times are UTC, and calendar dates and labels are UTC dates, so the
    session time zone is set to UTC when it is anything else.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    declared = TABLES[name]
    path = table_path(root_of_table(spark, root, name), name)
    if not strict:
        return spark.read.schema(declared).parquet(path)
    # One listing: the relation read for the footer check is the one returned.
    stored = spark.read.parquet(path)
    check_schema(stored.schema, declared, name)
    return stored.select(*[F.col(f.name).cast(f.dataType) if stored.schema[f.name].dataType != f.dataType
                           else F.col(f.name) for f in declared.fields])


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def check_files(table: DataFrame, name: str, at_once: int = 32) -> None:
    """Compare each file of ``table`` with the declaration of ``name``; only footers are read, ``at_once`` at a time."""
    spark, files = table.sparkSession, table.inputFiles()

    def check(file: str) -> None:
        check_schema(spark.read.parquet(unquote(file)).schema, TABLES[name], f"{name} ({file})")

    if len(files) > 1:  # the only file of a table was checked when it was read
        with ThreadPool(at_once) as pool:
            pool.map(check, files)


RAW_TABLES = tuple(TABLES)


def load_raw_tables(spark: SparkSession, root: str, names=RAW_TABLES) -> tuple[DataFrame, dict]:
    """Read every raw table strictly; return row counts per table and the typed frames.
    A file whose columns or types differ from the declaration fails the job.

    The counts come from one job: each table contributes a one-row partial count
    and the rows are unioned, so nothing but counts reaches the driver.
    """
    frames = {n: read_table(spark, root, n) for n in names}
    for n, df in frames.items():
        check_files(df, n)
    counts = None
    for n, df in frames.items():
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts, frames


def publish_typed_copies(frames: dict, out_root: str) -> None:
    """Write typed Parquet copies of the tables read by ``load_raw_tables``."""
    for n, df in frames.items():
        df.write.mode("errorifexists").parquet(table_path(out_root, n))


LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS rows FROM {name}" for name in RAW_TABLES)
