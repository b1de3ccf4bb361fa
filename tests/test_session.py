"""How tables are written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrameWriter

from vitrine import session
from vitrine.streaming.versions import write_version


def test_folders_are_written_without_sorting_by_folder(spark, tmp_path, monkeypatch):
    open_files, write = [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.range(1000).selectExpr("id", "id % 3 AS part").coalesce(1)
    stored = session.save_table(rows, os.path.join(tmp_path, "table"), partition_by=["part"])
    assert {(r["id"], r["part"]) for r in stored.collect()} == {(i, i % 3) for i in range(1000)}
    assert open_files[0] >= 3  # Spark sorts only what goes to more folders than that
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_hexadecimal_ids_are_stored_in_little_more_than_their_bytes(spark, tmp_path):
    ids = spark.range(20_000).selectExpr("sha2(string(id), 256) AS customer_id").coalesce(1)
    session.save_table(ids, os.path.join(tmp_path, "table"))
    write_version(ids, os.path.join(tmp_path, "versions"), 0)
    for folder in ("table", "versions/batch_id=0"):
        files = [f for f in os.scandir(os.path.join(tmp_path, folder)) if f.name.endswith(".parquet")]
        assert sum(f.stat().st_size for f in files) < 20_000 * 45  # of 64 digits, which are 32 bytes
