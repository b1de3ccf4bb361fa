"""Published tables: what readers see after a rerun, after a failed build and in a new session."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import rows_of
from vitrine import catalogue
from vitrine.plans import interactions, serving


def test_rerun_replaces_and_a_failed_build_leaves_the_old_tables(spark, small_dir, monkeypatch):
    interactions.interaction_tables_build(spark, small_dir)
    want = rows_of(interactions.interaction_tables_build(spark, small_dir).collect())
    before = catalogue.current_tables(spark, interactions.build_of(small_dir))

    def broken(*args):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(interactions.I, "keep_frequent_customers", broken)
    with pytest.raises(RuntimeError):
        interactions.interaction_tables_build(spark, small_dir)
    assert catalogue.current_tables(spark, interactions.build_of(small_dir)) == before
    tables = interactions.built_tables(spark.newSession(), small_dir)
    assert set(tables) == set(interactions.BUILT)
    assert rows_of(tables["filtered"].collect()) == want
    assert rows_of(tables["articles"].collect()) == rows_of(interactions.prepared(spark, small_dir)["articles"].collect())


def test_unpublished_collection_has_no_tables(spark):
    assert catalogue.current_tables(spark, "never built") == {}


def test_latest_run_gives_its_own_rows_or_none(spark):
    """Made-up runs: the latest successful one may have stored nothing."""
    day = dt.datetime(2020, 1, 1)
    runs = lambda *rows: spark.createDataFrame(
        [(run, "RecsysFlow", status, day + dt.timedelta(days=k)) for k, (run, status) in enumerate(rows)],
        "run_id string, flow_name string, status string, started_at timestamp")
    head = lambda user: spark.createDataFrame([(1, user, "a", "b", "u", "v", "shoes")],
                                              serving.INSPECTION_ROWS.removeprefix("run_id string, "))
    for run in ("older", "newer", "failed"):
        serving.store_inspection(spark, head(run), run)
    serving.store_inspection(spark, head("again"), "newer")
    found = serving.latest_run_scan(spark, runs(("older", "completed"), ("newer", "COMPLETED"), ("failed", "failed")))
    assert [(r["run_id"], r["user_id"]) for r in found.collect()] == [("newer", "again")]
    nothing = serving.latest_run_scan(spark, runs(("older", "completed"), ("without output", "completed")))
    assert nothing.columns == found.columns and nothing.count() == 0
    assert serving.latest_run_scan(spark, runs(("failed", "failed"))).count() == 0
