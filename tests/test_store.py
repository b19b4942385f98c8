"""Versioned tables, keyed upserts, concurrent appends and change logs."""

import threading

import pytest

from cartwheel.sources import store


def test_upsert_replaces_and_inserts(spark, tmp_path):
    t = store.VersionedTable(spark, str(tmp_path / "t"))
    assert t.read() is None
    store.upsert(t, spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), ["k"])
    out = store.upsert(t, spark.createDataFrame([(2, "B"), (3, "c")], "k bigint, v string"), ["k"])
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, "B"), (3, "c")]
    assert t.versions() == [1, 2]
    assert sorted(map(tuple, t.read(1).collect())) == [(1, "a"), (2, "b")]


def test_rerun_of_same_upsert_changes_nothing(spark, tmp_path):
    t = store.VersionedTable(spark, str(tmp_path / "t"))
    delta = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    first = sorted(map(tuple, store.upsert(t, delta, ["k"]).collect()))
    again = sorted(map(tuple, store.upsert(t, delta, ["k"]).collect()))
    assert first == again


def test_schema_change_fails(spark, tmp_path):
    t = store.VersionedTable(spark, str(tmp_path / "t"))
    store.upsert(t, spark.createDataFrame([(1, "a")], "k bigint, v string"), ["k"])
    with pytest.raises(store.SchemaChangeError):
        store.upsert(t, spark.createDataFrame([(1, 2)], "k bigint, v int"), ["k"])


def test_ordered_upsert_equals_one_by_one(spark, tmp_path):
    deltas = spark.createDataFrame(
        [(1, "a", 1), (2, "b", 1), (1, "a2", 2), (3, "c", 3), (2, "b3", 3)], "k bigint, v string, run int"
    )
    a = store.VersionedTable(spark, str(tmp_path / "a"))
    for r in (1, 2, 3):
        store.upsert(a, deltas.filter(f"run = {r}").drop("run"), ["k"])
    b = store.VersionedTable(spark, str(tmp_path / "b"))
    out = store.upsert_ordered(b, deltas, ["k"], "run")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, a.read().collect()))


def test_concurrent_appends_lose_nothing(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "cast(id as string) as s")
    path = str(tmp_path / "store")
    results = []

    def write():
        results.append(store.append(df, path, "batch-1"))

    threads = [threading.Thread(target=write) for _ in range(3)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert results == [100, 100, 100]
    assert store.read_store(spark, path).count() == 300


def test_change_log_keeps_latest_per_key(spark, tmp_path):
    log = store.ChangeLog(spark, str(tmp_path / "log"), ["k"])
    log.write_batch(spark.createDataFrame([(1, 10), (2, 20)], "k bigint, n bigint"), 0)
    log.write_batch(spark.createDataFrame([(1, 11)], "k bigint, n bigint"), 1)
    log.write_batch(spark.createDataFrame([(1, 11)], "k bigint, n bigint"), 1)  # a replayed batch
    assert sorted(map(tuple, log.current().collect())) == [(1, 11), (2, 20)]


def test_write_partition_replaces_only_its_value(spark, tmp_path):
    path = str(tmp_path / "p")
    schema = "d string, n int"
    store.write_partition(spark.createDataFrame([("2025-01-01", 1)], schema), path, "d", "2025-01-01")
    store.write_partition(spark.createDataFrame([("2025-01-02", 2)], schema), path, "d", "2025-01-02")
    out = store.write_partition(spark.createDataFrame([("2025-01-02", 5)], schema), path, "d", "2025-01-02")
    assert [tuple(r) for r in out.collect()] == [("2025-01-02", 5)]
    first = store.read_partition(spark, path, "d", "2025-01-01", spark.createDataFrame([], schema).schema)
    assert [tuple(r) for r in first.collect()] == [("2025-01-01", 1)]
    empty = store.read_partition(spark, path, "d", "2025-01-03", spark.createDataFrame([], schema).schema)
    assert empty.count() == 0


def test_rebuild_keeps_earlier_versions(spark, tmp_path):
    path = str(tmp_path / "t")
    store.write_table(spark.createDataFrame([(1,)], "a int"), path)
    back = store.write_table(spark.createDataFrame([(2,)], "a int"), path)
    assert [r.a for r in back.collect()] == [2]
    assert store.VersionedTable(spark, path).versions() == [1, 2]


def test_batch_written_once(spark, tmp_path):
    path = str(tmp_path / "s")
    df = spark.createDataFrame([(1,)], "a int")
    assert store.write_batch_once(df, path, 7) == 1
    assert store.write_batch_once(df, path, 7) == 0
    assert spark.read.parquet(path).count() == 1


def test_uncommitted_version_is_ignored(spark, tmp_path):
    t = store.VersionedTable(spark, str(tmp_path / "t"))
    store.upsert(t, spark.createDataFrame([(1, "a")], "k bigint, v string"), ["k"])
    (tmp_path / "t" / "version=2" / "_temporary").mkdir(parents=True)  # a write that died before committing
    assert t.current_version() == 1
    out = store.upsert(t, spark.createDataFrame([(2, "b")], "k bigint, v string"), ["k"])
    assert t.current_version() == 3
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, "b")]


def test_materialize_kinds(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    view = store.materialize(df, "cartwheel_test_view", "view", comments={"k": "the key"})
    assert spark.table("cartwheel_test_view").count() == 1
    assert view.schema["k"].metadata == {"comment": "the key"}
    table = store.materialize(df, "t", "table", str(tmp_path / "t"), comments={"v": "a value"})
    assert table.schema["v"].metadata == {"comment": "a value"}
    assert store.materialize(df, "e", "ephemeral") is df
    with pytest.raises(ValueError):
        store.materialize(df, "x", "snapshot")


def test_empty_delta_adds_no_version(spark, tmp_path):
    t = store.VersionedTable(spark, f"file://{tmp_path}/t")
    rows = spark.createDataFrame([(1, "a")], "k bigint, v string")
    store.upsert(t, rows, ["k"])
    assert store.upsert(t, rows.where("k > 1"), ["k"]).count() == 1
    assert t.versions() == [1]


def test_unfinished_attempt_of_a_batch_is_ignored(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "a int")
    half = tmp_path / "s" / "batch=000000000003" / "attempt=died"
    df.write.parquet(str(half))
    (half / "_SUCCESS").unlink()  # as if the write had died while committing
    assert store.write_batch_once(df, str(tmp_path / "s"), 3) == 1
    assert store.read_batches(spark, str(tmp_path / "s")).count() == 1


def test_empty_partitioned_table_reads_back(spark, tmp_path):
    df = spark.createDataFrame([], "a int, d string")
    assert store.write_table(df, str(tmp_path / "t"), partition_by=("d",)).count() == 0
