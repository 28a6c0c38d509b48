"""The file primitives that publishing relies on."""

from __future__ import annotations

import json
import os
import tempfile

from classbook.sources import storage


def test_atomic_create_is_a_commit_point(spark):
    folder = tempfile.mkdtemp(prefix="classbook-store-")
    path = os.path.join(folder, "commit.json")
    assert storage.write_json_atomic(spark, path, {"version": "a"})
    assert not storage.write_json_atomic(spark, path, {"version": "b"})
    assert json.loads(storage.read_text(spark, path)) == {"version": "a"}
    assert storage.list_names(spark, folder) == ["commit.json"]


def test_input_digest_follows_the_files(spark):
    folder = tempfile.mkdtemp(prefix="classbook-inputs-")
    table = os.path.join(folder, "t.parquet")
    spark.createDataFrame([(1,)], "x int").write.parquet(table)
    first = storage.input_fingerprint(spark, [table])
    assert storage.input_fingerprint(spark, [table]) == first
    spark.createDataFrame([(2,)], "x int").write.mode("append").parquet(table)
    assert storage.input_fingerprint(spark, [table]) != first
    assert storage.input_fingerprint(spark, [os.path.join(folder, "missing")]) != first


def test_shared_folder_comes_from_the_session(spark):
    assert storage.job_dir(spark, "x").startswith(storage.shared_dir(spark))


def test_ids_in_sequence_take_little_room(spark, tmp_path):
    storage.write_table(spark.range(1_000_000, numPartitions=1).withColumnRenamed("id", "id_alumno"), f"{tmp_path}/ids")
    assert sum(f.stat().st_size for f in (tmp_path / "ids").glob("*.parquet")) < 100_000
    assert spark.read.parquet(f"{tmp_path}/ids").distinct().count() == 1_000_000
