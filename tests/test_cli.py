"""The command-line entry lists the reports and runs one over a folder."""

from __future__ import annotations

from ledgerline.__main__ import main, reports
from ledgerline.plans import revenue


def test_lists_only_runnable_reports():
    names = set(reports())
    assert {"monthly_revenue_trend", "rfm_segments", "load_shop_tables",
            "stream_monthly_revenue"} <= names
    assert not names & {"read_declared", "start_view", "source_stream"}


def test_writes_a_report(spark, data_dir, scratch):
    out = f"{scratch}/trend"
    assert main(["monthly_revenue_trend", str(data_dir / "sf0.001"), "--out", out]) == 0
    expected = revenue.monthly_revenue_trend(spark, str(data_dir / "sf0.001"))
    assert sorted(spark.read.parquet(out).collect()) == sorted(expected.collect())
