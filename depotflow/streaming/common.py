"""Shared pieces of the streaming jobs: file sources with declared schemas and
runs that stop when the available input is consumed.

Every stream keeps its progress and state under a checkpoint folder and writes
to a sink whose commits are tied to that checkpoint, so a stopped run resumes
where it left off without applying an event twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.sources.schemas import TABLES
from depotflow.sources.tables import table_path


def source_path(spark: SparkSession, path: str) -> str:
    """The file stream source watches folders; a single file is watched through a
    one-file glob of its own name."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, root_or_path: str, name: str, max_files: int | None = None,
                path: str | None = None) -> DataFrame:
    """A table as a stream with its declared schema (no inference)."""
    src = path or table_path(root_or_path, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path(spark, src))


def run_available(writer, timeout: float | None = None) -> None:
    """Process everything available now in one or more triggers, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout) if timeout else query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def batch_committed(spark: SparkSession, base: str, batch_id: int) -> bool:
    """Whether a trigger's output was already committed (a replayed trigger is skipped)."""
    from depotflow.sources.snapshots import MARKER
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/batches/batch={batch_id}/attempt=*/{MARKER}")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.globStatus(pattern))


def commit_batch(spark: SparkSession, base: str, batch_id: int, parts: dict[str, DataFrame]) -> None:
    """Write a trigger's outputs into a fresh attempt folder and mark it committed
    last; readers ignore attempts without the marker."""
    import uuid

    from depotflow.sources.snapshots import write_marker
    folder = f"{base}/batches/batch={batch_id}/attempt={uuid.uuid4().hex}"
    for part, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{part}")
    write_marker(spark, folder, str(batch_id))


def committed_folders(spark: SparkSession, base: str) -> list[str]:
    """Folders of committed triggers, one per trigger."""
    from depotflow.sources.snapshots import MARKER
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/batches/batch=*/attempt=*/{MARKER}")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return sorted(str(st.getPath().getParent().toString()) for st in found)


class StaticSides:
    """Static inputs of stream-static joins, kept (memory, spilling to disk) for
    the life of one stream run so that triggers do not re-read and re-shuffle
    them; ``release`` drops them when the run ends."""

    def __init__(self):
        self.frames: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        from pyspark import StorageLevel
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.frames.append(kept)
        return kept

    def release(self) -> None:
        for df in self.frames:
            df.unpersist()
        self.frames.clear()
