"""Strict reads, raw-table counts, write-once snapshots and schema evolution."""

import os

import pytest
from pyspark.sql import functions as F

from depotflow.operators import quality
from depotflow.sources.schemas import SHOP_ORDERS
from depotflow.sources.snapshots import evolve_schema, write_if_absent
from depotflow.sources.tables import SchemaMismatch, load_raw_tables, read_table


def test_mismatched_table_fails(spark, sf001, scratch):
    root = f"{scratch}/bad"
    read_table(spark, sf001, "products").withColumn("price", F.col("price").cast("double")) \
        .write.parquet(f"{root}/products.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "products")


def test_one_mismatched_file_of_a_table_fails(spark, sf001, scratch):
    products = read_table(spark, sf001, "products")
    products.write.parquet(f"{scratch}/a part/products.parquet")
    products.write.mode("append").parquet(f"{scratch}/a part/products.parquet")
    assert load_raw_tables(spark, f"{scratch}/a part", ["products"])[0].first().rows == 2 * products.count()
    products.drop("price").write.mode("append").parquet(f"{scratch}/a part/products.parquet")
    with pytest.raises(SchemaMismatch):
        load_raw_tables(spark, f"{scratch}/a part", ["products"])


def test_raw_table_counts(spark, sf001):
    import duckdb
    counts, _ = load_raw_tables(spark, sf001)
    got = {r.table: r.rows for r in counts.collect()}
    for name, n in got.items():
        assert n == duckdb.connect().execute(f"SELECT count(*) FROM '{os.path.join(sf001, name)}.parquet'").fetchone()[0]
    assert len(got) == 12


def test_snapshot_written_only_once(spark, sf001, scratch):
    inv = read_table(spark, sf001, "inventory")
    path = f"{scratch}/inventory_snapshot"
    assert write_if_absent(quality.dedup_inventory(inv), path)
    first = sorted(spark.read.parquet(path).collect(), key=str)
    assert not write_if_absent(inv.limit(3), path)
    assert sorted(spark.read.parquet(path).collect(), key=str) == first


def test_evolving_orders_adds_missing_columns(spark, sf001):
    old = read_table(spark, sf001, "shop_orders").drop("payment_reference", "reconciled_at", "delivery_address")
    evolved = evolve_schema(old, SHOP_ORDERS)
    assert evolved.schema == SHOP_ORDERS or [f.name for f in evolved.schema] == [f.name for f in SHOP_ORDERS]
    assert evolved.filter(F.col("reconciled_at").isNotNull()).count() == 0
    assert evolve_schema(evolved, SHOP_ORDERS).count() == old.count()


def test_python_on_executors_needs_no_install(data_dir, scratch):
    """The approval fold runs Python on executors; from a working directory
    outside the repository the workers must get the package from the session."""
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = f"""
import sys
sys.path.insert(0, {repo!r})
from depotflow.session import build_session
from depotflow.plans import jobs
spark = build_session("local[2]", shuffle_partitions=2)
spark.sparkContext.setCheckpointDir({scratch!r})
print("outcomes", jobs.transfer_decisions(spark, {os.path.join(data_dir, 'sf0.001')!r}).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=scratch, env=env, capture_output=True, text=True,
                          timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "outcomes " in done.stdout
