"""Sinks: table snapshots published together, write-once tables, schema
evolution, RFC 4180 CSV exports and the append-only confirmation log.

Plain Parquet has no transactions, so several tables that change together are
written into a new snapshot folder and a ``_PUBLISHED`` marker is written last.
``latest_snapshot`` finds the newest folder that has the marker. Any job takes such
a folder as its root: the marker names the root that holds the tables the snapshot
did not change. A path being read is never overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_marker(spark: SparkSession, folder: str, text: str = "") -> None:
    fs, p = _fs(spark, f"{folder.rstrip('/')}/{MARKER}")
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def publish_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                     snapshot_id: str | None = None, base: str | None = None) -> str:
    """Write every table into ``root/snapshot=<id>/<name>.parquet`` and mark the folder
    published only after all writes succeeded. Tables that it lacks are read from
    ``base``, a folder of raw tables or another snapshot. Returns the snapshot folder."""
    sid = snapshot_id or uuid.uuid4().hex
    folder = f"{root.rstrip('/')}/snapshot={sid}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    write_marker(spark, folder, json.dumps({"tables": sorted(tables), "base": base}))
    return folder


def is_published(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/{MARKER}")


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The folder below ``root`` that was published last, or None if there is none."""
    fs, pattern = _fs(spark, f"{root.rstrip('/')}/snapshot=*/{MARKER}")
    found = [(f.getModificationTime(), f.getPath().getParent().toString()) for f in fs.globStatus(pattern) or []]
    return max(found)[1] if found else None


def root_of_table(spark: SparkSession, root: str, name: str) -> str:
    """``root``, or the root below it in a chain of snapshots that holds the table ``name``."""
    at = root
    while at and not path_exists(spark, f"{at.rstrip('/')}/{name}.parquet"):
        if not is_published(spark, at):
            return root
        fs, marker = _fs(spark, f"{at.rstrip('/')}/{MARKER}")
        stream = fs.open(marker)
        at = json.loads(bytes(stream.readAllBytes()).decode("utf-8"))["base"]
        stream.close()
    return at or root


def write_if_absent(df: DataFrame, path: str) -> bool:
    """Write ``df`` as a new table unless ``path`` already exists; returns whether it wrote.
    An existing table is left exactly as it is."""
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    df.write.mode("ignore").parquet(path)
    return True


def evolve_schema(df: DataFrame, current: T.StructType) -> DataFrame:
    """Bring a table written by an older version to ``current``: missing columns
    are added as typed nulls, columns come out in current order, and those that
    ``current`` does not know follow as they are. Idempotent."""
    cols, known = [], set(current.names)
    for field in current.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *[c for c in df.columns if c not in known])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write RFC 4180 CSV: comma separated, header line, fields with a comma, quote
    or line break quoted and inner quotes doubled, null as an empty field.

    Rows keep the frame's sort order: a range-partitioned sort writes part files
    whose name order is row order. ``single_file`` asks for one part (for exports
    handed to people); otherwise parts are written in parallel.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("escapeQuotes", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", None)
     .option("emptyValue", '""')
     .option("lineSep", "\n")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .csv(path))


#: Stands for a quoted empty field while a file is read, to tell it from a null.
_EMPTY = "\x00empty"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its schema: text as written, an empty field as null and a
    quoted empty one as empty text (multi-line quoted fields allowed)."""
    rows = (spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("emptyValue", _EMPTY)
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path))
    return rows.select(*[F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema])


#: The line that opens each entry of the confirmation log.
RULE = "~" * 40


def append_text_log(blocks: DataFrame, path: str) -> None:
    """Append one text block per row (column ``block``) to a text log folder."""
    blocks.select("block").write.mode("append").text(path)


def confirmation_log_blocks(messages: DataFrame, at) -> DataFrame:
    """Ruled audit block per message: recipient, subject, time and body.
    ``at`` is the time Column to print (the run time or the order time)."""
    sent = F.concat(F.date_format(at, "yyyy-MM-dd HH:mm:ss"), F.lit(" to "), F.col("recipient"))
    block = F.concat_ws("\n", F.lit(RULE), sent, F.col("subject"), F.lit(""), F.col("body"))
    return messages.select(block.alias("block"))
