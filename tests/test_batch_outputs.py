"""The batch job writes each table where readers expect it, partitioned as documented."""

from __future__ import annotations

import os

from oracle import data_dir
from sensorlake.plans import batch, jobs


def test_write_outputs(spark, tmp_path):
    tables = data_dir("sf0.001")
    out = str(tmp_path / "out")
    batch.write_outputs(spark, tables, out, "first")
    batch.write_outputs(spark, data_dir("odd"), out, "second")
    batch.write_outputs(spark, tables, out, "first")
    batch.import_cells(spark, tables, out)
    assert spark.read.parquet(f"{out}/raw/run=first").count() == jobs.raw_log(spark, tables).count()
    assert spark.read.parquet(f"{out}/aggregated/run=first").count() == jobs.aggregated_log(spark, tables).count()
    assert spark.read.parquet(f"{out}/log/run=first").count() == jobs.stored_log(spark, tables).count()
    assert any(name.startswith("day=") for name in os.listdir(f"{out}/raw/run=first"))
    assert any(name.startswith("route=") for name in os.listdir(f"{out}/feeds/run=first"))
    assert any(name.startswith("out_topic=") for name in os.listdir(f"{out}/routed/run=first"))
    assert any(name.startswith("store=") for name in os.listdir(f"{out}/imported"))
    messages = spark.read.text(f"{out}/feeds/run=first").count()
    assert messages == jobs.feed_rows(spark, tables).count()
    assert set(os.listdir(f"{out}/log")) == {"run=first", "run=second"}
    assert spark.read.text(f"{out}/aggregated_topic/run=first").count() == jobs.daily_report(spark, tables).count()
