"""Streaming jobs: final tables against DuckDB statements, and restart behaviour."""

from __future__ import annotations

import os

import duckdb
import pytest

from orderlens.plans import stream_jobs as J
from orderlens.operators.series import add_window_features, daily_rollup
from orderlens.sources.tables import distinct_orders
from orderlens.streaming import orders_stream as ST
from orderlens.streaming.period_totals import batch_runs
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (J.order_upsert, J.ORDER_UPSERT_SQL, ["order_id"]),
    (J.stream_order_upsert, J.ORDER_UPSERT_SQL, ["order_id"]),
    (J.stream_daily_rollup, J.STREAM_DAILY_ROLLUP_SQL, ["city", "date"]),
    (J.stream_hourly_orders, J.STREAM_HOURLY_ORDERS_SQL, ["city", "window_start"]),
    (J.stream_order_dedup, J.STREAM_ORDER_DEDUP_SQL, ["order_id"]),
    (J.stream_anomaly_flags, J.STREAM_ANOMALY_FLAGS_SQL, ["city", "date"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf0001, job, sql, key):
    want = duck(sf0001).execute(sql).fetchall()
    assert want
    assert_same_rows(job(spark, sf0001), want, key, rel=1e-9, abs_=1e-9)


def _split_source(base_dir, table, parts, folder):
    """Cut a table into ``parts`` Parquet files in row order, as a stream of arrivals."""
    os.makedirs(folder, exist_ok=True)
    n = duckdb.sql(f"SELECT COUNT(*) FROM '{base_dir}/{table}.parquet'").fetchall()[0][0]
    step = -(-n // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        duckdb.sql(f"COPY (SELECT * FROM '{base_dir}/{table}.parquet' LIMIT {step} OFFSET {i * step}) "
                   f"TO '{path}' (FORMAT PARQUET)")
        files.append(path)
    return files


def test_daily_rollup_restart_gives_same_table(spark, sf0001, tmp_path):
    files = _split_source(sf0001, "order_lines", 6, str(tmp_path / "all"))
    feed = tmp_path / "feed"
    feed.mkdir()
    paths = ST.StreamPaths(str(tmp_path / "run"))
    for f in files[:3]:
        os.link(f, feed / os.path.basename(f))
    ST.daily_rollup_stream(spark, str(feed), paths).count()
    for f in files[3:]:
        os.link(f, feed / os.path.basename(f))
    got = ST.daily_rollup_stream(spark, str(feed), paths)
    want = duck(sf0001).execute(J.STREAM_DAILY_ROLLUP_SQL).fetchall()
    assert_same_rows(got, want, ["city", "date"])


def test_dedup_restart_writes_each_order_once(spark, sf0001, tmp_path):
    files = _split_source(sf0001, "order_lines", 5, str(tmp_path / "all"))
    feed = tmp_path / "feed"
    feed.mkdir()
    paths = ST.StreamPaths(str(tmp_path / "run"))
    for f in files[:2]:
        os.link(f, feed / os.path.basename(f))
    ST.dedup_orders(spark, str(feed), paths)
    for f in files[2:]:
        os.link(f, feed / os.path.basename(f))
    out = ST.dedup_orders(spark, str(feed), paths)
    ids = [r.order_id for r in out.select("order_id").collect()]
    assert len(ids) == len(set(ids))
    want = duck(sf0001).execute("SELECT COUNT(DISTINCT order_id) FROM order_lines").fetchall()[0][0]
    assert len(ids) == want


def test_dedup_keeps_orders_of_late_files(spark, sf0001, tmp_path):
    """The newer half of the feed comes first, so the older one is behind the watermark; then the older one is repeated."""
    files = _split_source(sf0001, "order_lines", 2, str(tmp_path / "all"))
    feed = tmp_path / "feed"
    feed.mkdir()
    paths = ST.StreamPaths(str(tmp_path / "run"))
    want = duck(sf0001).execute("SELECT DISTINCT order_id FROM order_lines ORDER BY 1").fetchall()
    for name, f in (("newer", files[1]), ("older", files[0]), ("again", files[0])):
        os.link(f, feed / f"{name}.parquet")
        out = ST.dedup_orders(spark, str(feed), paths)
    assert sorted(r.order_id for r in out.select("order_id").collect()) == [r[0] for r in want]


def test_upsert_replay_changes_nothing(spark, sf0001, tmp_path):
    files = _split_source(sf0001, "order_updates", 3, str(tmp_path / "u"))
    feed = tmp_path / "feed"
    feed.mkdir()
    for f in files:
        os.link(f, feed / os.path.basename(f))
    # the same feed delivered a second time under new file names
    for f in files:
        os.link(f, feed / ("again-" + os.path.basename(f)))
    paths = ST.StreamPaths(str(tmp_path / "run"))
    orders = J.orders(spark, sf0001)
    got = ST.upsert_stream(spark, str(feed), orders, paths).select(*J.UPSERT_COLUMNS)
    want = duck(sf0001).execute(J.ORDER_UPSERT_SQL).fetchall()
    assert_same_rows(got, want, ["order_id"])


def test_hourly_and_anomaly_streams_restart_to_the_same_tables(spark, sf0001, tmp_path):
    files = _split_source(sf0001, "order_lines", 4, str(tmp_path / "all"))
    feed = tmp_path / "feed"
    feed.mkdir()
    hourly, flags = ST.StreamPaths(str(tmp_path / "hourly")), ST.StreamPaths(str(tmp_path / "flags"))
    for f in files[:2]:
        os.link(f, feed / os.path.basename(f))
    ST.hourly_orders_stream(spark, str(feed), hourly).count()
    ST.anomaly_flags_stream(spark, str(feed), flags).count()
    for f in files[2:]:
        os.link(f, feed / os.path.basename(f))
    con = duck(sf0001)
    assert_same_rows(ST.hourly_orders_stream(spark, str(feed), hourly),
                     con.execute(J.STREAM_HOURLY_ORDERS_SQL).fetchall(), ["city", "window_start"])
    got = ST.anomaly_flags_stream(spark, str(feed), flags)
    assert_same_rows(got, con.execute(J.STREAM_ANOMALY_FLAGS_SQL).fetchall(), ["city", "date"])


def test_rollups_lose_no_order_when_files_arrive_out_of_order(spark, sf0001, tmp_path):
    """The newer half of the feed comes first, cut in the middle of a day; each closed day is published once."""
    files = _split_source(sf0001, "order_lines", 2, str(tmp_path / "all"))
    feed = tmp_path / "feed"
    feed.mkdir()
    paths = ST.StreamPaths(str(tmp_path / "run"))
    for f in reversed(files):
        os.link(f, feed / os.path.basename(f))
        daily = ST.daily_rollup_stream(spark, str(feed), paths)
        flags = ST.anomaly_flags_stream(spark, str(feed), ST.StreamPaths(str(tmp_path / "flags")))
    con = duck(sf0001)
    assert_same_rows(daily, con.execute(J.STREAM_DAILY_ROLLUP_SQL).fetchall(), ["city", "date"])
    assert_same_rows(flags, con.execute(J.STREAM_ANOMALY_FLAGS_SQL).fetchall(), ["city", "date"])
    published = spark.read.parquet(*ST.complete_runs(spark, paths.table("daily_rollup")))
    assert published.count() == published.select("city", "date").distinct().count() > 0
    for root, name, result in ((paths, "daily_rollup", daily), (ST.StreamPaths(str(tmp_path / "flags")), "anomaly_flags", flags)):
        now = {}
        for table in (name, f"{name}_corrections"):
            rows = spark.read.parquet(*ST.complete_runs(spark, root.table(table))).select(result.columns).collect()
            assert rows
            now |= {(r.city, r.date): r for r in rows}
        want = {(r.city, r.date): r for r in result.collect()}
        assert now == {key: want[key] for key in now}


def test_daily_features_equal_the_batch_features_after_restarts(spark, sf0001, tmp_path):
    """Without late records; the files come in three runs, the newest first, and one of them comes again."""
    on_time = spark.read.parquet(f"{sf0001}/order_lines.parquet").where("ingested_at < datetime + INTERVAL 2 DAYS").orderBy("ingested_at").coalesce(1)
    on_time.write.parquet(str(tmp_path / "base" / "order_lines.parquet"))
    feed = tmp_path / "feed"
    for where in ["year(datetime) = 2024", "year(datetime) = 2022", "year(datetime) = 2023 OR month(datetime) = 12"]:
        on_time.where(where).write.mode("append").parquet(str(feed))
        found = ST.daily_features_stream(spark, str(feed), ST.StreamPaths(str(tmp_path / "run")))
    want = add_window_features(daily_rollup(distinct_orders(on_time), ["city"]), "daily_revenue", ["city"])
    assert found.columns == ["city", "date", *want.columns[2:]]
    assert_same_rows(found, [tuple(r) for r in want.collect()], ["city", "date"], rel=1e-9, abs_=1e-9)


def test_later_runs_read_only_new_records(spark, sf0001, tmp_path):
    files = _split_source(sf0001, "order_lines", 3, str(tmp_path / "all"))
    feed = tmp_path / "feed"
    feed.mkdir()
    paths = ST.StreamPaths(str(tmp_path / "run"))
    stored = []
    for f in files:
        os.link(f, feed / os.path.basename(f))
        daily = ST.daily_rollup_stream(spark, str(feed), paths)
        stored.append([spark.read.parquet(run).count() for run in batch_runs(spark, paths.table("daily_periods/records"))])
    assert [len(s) for s in stored] == [1, 2, 3] and stored[2][:2] == stored[1]
    assert sum(stored[2]) == duck(sf0001).execute("SELECT COUNT(DISTINCT order_id) FROM order_lines").fetchone()[0]
    assert daily.agg({"daily_orders": "sum"}).first()[0] <= sum(stored[2])


@pytest.mark.parametrize("job,module", [(J.order_upsert, J), (J.stream_order_upsert, ST)], ids=["batch", "stream"])
def test_unknown_updates_are_found_by_ids_alone(spark, sf0001, monkeypatch, job, module):
    """The orders with all their columns are merged once, not again for the quarantine."""
    plans = []
    monkeypatch.setattr(module, "write_run", lambda df, table: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    job(spark, sf0001)
    assert len(plans) == 1 and "LeftAnti" in plans[0] and "datetime#" not in plans[0]
