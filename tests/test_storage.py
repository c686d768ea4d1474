"""Tests for shared storage directories and upsert tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airloom.sources import folders
from airloom.sources.sinks import overwrite_partitions
from airloom.sources.upserts import UpsertTable
from tests.support import frame, collect_sorted_rows

DDL = "key string, n long, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def add_up(stored, new):
    return stored.unionByName(new).groupBy("key", "day").agg(F.sum("n").alias("n"))


def list_loads(table_dir):
    return sorted(path.name for path in Path(table_dir).iterdir())


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get(folders.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in file
        for file in folders.stage_as_parquet(spark.range(3)).inputFiles()
    )
    assert folders.checkpoint(spark.range(3)).count() == 3
    assert list(Path(shared_dir).glob("*/rdd-*"))


def test_shared_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=folders.SHARED_FOLDER_SETTING):
        folders.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_overwrite_partitions_requires_partition_columns(spark, out):
    with pytest.raises(ValueError, match="partition"):
        overwrite_partitions(spark.range(1), out)


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, out):
    table = UpsertTable(spark, out, DDL, "day")
    table.merge(1, frame(spark, [("a", 1, MONDAY), ("a", 10, TUESDAY)], DDL), add_up)
    for _ in range(2):
        table.merge(
            2, frame(spark, [("a", 5, TUESDAY), ("b", 7, TUESDAY)], DDL), add_up
        )
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, MONDAY),
        ("a", 15, TUESDAY),
        ("b", 7, TUESDAY),
    ]
    assert [path.name for path in Path(out, "load=2").glob("day=*")] == [
        f"day={TUESDAY}"
    ]


def test_uncommitted_load_is_ignored(spark, out):
    table = UpsertTable(spark, out, DDL, "day")
    table.merge(1, frame(spark, [("a", 1, MONDAY)], DDL), add_up)
    frame(spark, [("a", 99, MONDAY)], DDL).write.partitionBy("day").parquet(
        f"{out}/load=2"
    )
    assert collect_sorted_rows(table.read(), "n") == [(1,)]
    table.merge(2, frame(spark, [("a", 2, MONDAY)], DDL), add_up)
    assert collect_sorted_rows(table.read(), "n") == [(3,)]


def test_cleanup_deletes_only_superseded_loads_from_current_run(spark, out):
    UpsertTable(spark, out, DDL, "day").merge(
        0, frame(spark, [("a", 1, TUESDAY)], DDL), add_up
    )
    table = UpsertTable(spark, out, DDL, "day")
    for load_id, day in enumerate([MONDAY, TUESDAY, TUESDAY, TUESDAY], start=1):
        table.merge(load_id, frame(spark, [("a", 1, day)], DDL), add_up)
    assert list_loads(out) == ["load=0", "load=1", "load=3", "load=4"]
    assert collect_sorted_rows(table.read(), "day", "n") == [(MONDAY, 1), (TUESDAY, 4)]
