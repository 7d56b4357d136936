"""Lineage cuts and run-folder publishing: results stay equal and nothing written is removed."""

from __future__ import annotations

import os

from orderlens.session import cut_lineage, is_small, plan_size_bytes
from orderlens.sources.publish import complete_runs, latest_run, publish, write_run


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    cut = cut_lineage(df.where("id % 3 = 0"), "test_cut")
    assert sorted(r.id for r in cut.collect()) == list(range(0, 100, 3))


def test_runs_are_added_never_replaced(spark, tmp_path):
    table = str(tmp_path / "table")
    first = write_run(spark.range(3), table)
    second = write_run(spark.range(5), table)
    def names(paths):
        return [os.path.basename(p.rstrip("/")) for p in paths]

    assert names(complete_runs(spark, table)) == names(sorted([first, second]))
    assert names([latest_run(spark, table)]) == names([max(first, second)])
    assert spark.read.parquet(first).count() == 3
    source = tmp_path / "source.txt"
    source.write_text("x")
    built = []

    def build():
        built.append(1)
        return spark.range(7)

    assert publish(spark, table, [str(source)], build).count() == 7
    assert publish(spark, table, [str(source)], build).count() == 7
    assert len(built) == 1
    os.utime(source, (os.path.getmtime(source) + 60, os.path.getmtime(source) + 60))
    publish(spark, table, [str(source)], build)
    assert len(built) == 2 and len(complete_runs(spark, table)) == 4
    assert spark.read.parquet(first).count() == 3


def test_small_checks(spark, tmp_path):
    path = str(tmp_path / "lookup")
    spark.range(10).write.parquet(path)
    lookup = spark.read.parquet(path)
    assert plan_size_bytes(lookup) is not None and is_small(lookup, max_rows=100)
    assert not is_small(spark.range(1000), max_rows=10, max_bytes=0)
