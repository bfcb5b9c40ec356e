import os
import tempfile

from pyspark.sql import types as T

from gridpulse.sources.tables import TableStore

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_versions_create_and_epochs(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert store.read("t") is None
    first = store.create_if_absent("t", SCHEMA)
    assert store.create_if_absent("t", SCHEMA) == first          # idempotent
    assert store.read("t", SCHEMA).count() == 0
    assert store.current_epoch("t") == -1
    store.publish(spark.createDataFrame([(1, "a")], SCHEMA), "t", epoch=7)
    assert store.current_epoch("t") == 7
    assert [tuple(r) for r in store.read("t", SCHEMA).collect()] == [(1, "a")]


def test_uncommitted_version_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, root)
    store.publish(spark.createDataFrame([(1, "a")], SCHEMA), "t")
    # A version folder without its commit marker, as a crashed write leaves it.
    spark.createDataFrame([(2, "b")], SCHEMA).write.parquet(os.path.join(root, "t", "v9" * 10))
    os.remove(os.path.join(root, "t", "v9" * 10, "_SUCCESS"))
    assert [tuple(r) for r in store.read("t", SCHEMA).collect()] == [(1, "a")]


def test_append_log_is_replay_safe(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert store.read_log("log", SCHEMA).count() == 0
    rows = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    assert store.append(rows, "log", 0, cluster_by=["k"])
    assert not store.append(rows, "log", 0)                     # the same batch again
    assert store.append(rows.limit(0), "log", 1)
    assert sorted(tuple(r) for r in store.read_log("log", SCHEMA).collect()) == [(1, "a"), (2, "b")]


def test_epoch_read_back_for_many_versions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    empty = spark.createDataFrame([], SCHEMA)
    for epoch in range(12):
        store.publish(empty, "t", epoch=epoch)
        assert store.current_epoch("t") == epoch
    store.publish(empty, "t")
    assert store.current_epoch("t") == -1
