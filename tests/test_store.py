"""Replaceable tables: reruns replace, unfinished writes stay invisible."""

import pytest

from skylane.sources.store import TableStore


def test_replace_and_rerun(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    assert not store.exists("t")
    assert store.replace(spark.range(5), "t") == 5
    assert store.replace(spark.range(3), "t") == 3
    assert store.read("t").count() == 3
    counts = {r["table_name"]: r["n_rows"] for r in store.table_counts(["t"]).collect()}
    assert counts == {"t": 3}


def test_uncommitted_version_is_invisible(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    store.replace(spark.range(2), "t")
    store.write_version(spark.range(10), "t")
    assert store.read("t").count() == 2


def test_missing_table_raises(spark, scratch_dir):
    with pytest.raises(KeyError):
        TableStore(spark, f"{scratch_dir}/empty").read("nothing")


def test_commit_all_makes_tables_current_together(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    store.replace(spark.range(1), "a")
    store.replace(spark.range(1), "b")
    versions = {"a": store.write_version(spark.range(5), "a"), "b": store.write_version(spark.range(7), "b")}
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)
    assert store.commit_all(versions) == {"a": 5, "b": 7}
    assert (store.read("a").count(), store.read("b").count()) == (5, 7)
