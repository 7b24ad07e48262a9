"""Versioned storage: only committed versions are current."""

import os

from pyspark.sql import types as T

from marketlens.sources.storage import VersionedFolder, VersionedTable, output_root

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_table_versions_and_latest(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "t"), SCHEMA)
    assert table.versions() == [] and table.latest() is None
    assert table.latest_or_empty().count() == 0
    table.write(spark.createDataFrame([("a", 1)], SCHEMA))
    table.write(spark.createDataFrame([("b", 2), ("c", 3)], SCHEMA))
    assert table.versions() == [1, 2]
    assert sorted(r.k for r in table.latest().collect()) == ["b", "c"]
    # A folder without Spark's commit marker, as a stopped write leaves it.
    os.makedirs(os.path.join(scratch_dir, "t", "v000000003"))
    assert table.versions() == [1, 2]


def test_folder_commits_as_a_whole(spark, scratch_dir):
    versions = VersionedFolder(spark, os.path.join(scratch_dir, "f"))
    assert versions.latest() is None
    first = versions.begin()
    spark.createDataFrame([("a", 1)], SCHEMA).write.parquet(f"{first}/x.parquet")
    assert versions.latest() is None
    versions.commit(first)
    assert versions.latest() == first
    second = versions.begin()
    assert second.endswith("v000000002")
    spark.createDataFrame([("b", 2)], SCHEMA).write.parquet(f"{second}/x.parquet")
    assert versions.latest() == first
    # A stopped writer's folder is never reused; the next load takes a new one.
    assert versions.begin().endswith("v000000003")


def test_output_root_separates_inputs(spark):
    a = output_root(spark, "job", "/data/one")
    b = output_root(spark, "job", "/data/two")
    assert a != b and "/marketlens/job/" in a and "/marketlens/job/" in b
