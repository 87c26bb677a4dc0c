"""SQL users see the analytics as views and the category report as a table function."""

import os

from helpers import WORKED_AS_OF, worked_store

from shelfwise.plans import reports


def test_refresh_writes_every_result_and_keeps_report_order(spark, tmp_path):
    t = worked_store(spark)
    target = str(tmp_path / "reports")
    summary = {r["result_name"]: r["row_count"] for r in reports.refresh_reports(spark, t, target, WORKED_AS_OF).collect()}
    assert set(summary) == set(reports.RESULT_NAMES)
    assert summary["stock_valuation"] == 3 and summary["customers_by_spend"] == 2
    for name in reports.RESULT_NAMES:
        assert os.path.isdir(os.path.join(target, name))
    spend = [r["total_spend"] for r in reports.read_report(spark, target, "customers_by_spend").collect()]
    assert spend == sorted(spend, reverse=True)
    again = {r["result_name"]: r["row_count"] for r in reports.refresh_reports(spark, t, target, WORKED_AS_OF).collect()}
    assert again == summary


def test_a_refresh_stores_every_report_once(spark, tmp_path):
    counts = {r["result_name"]: r["row_count"] for r in reports.refresh_reports(spark, worked_store(spark), str(tmp_path), WORKED_AS_OF).collect()}
    assert set(counts) == set(reports.RESULT_NAMES) == {p.name for p in tmp_path.iterdir()}
    assert counts["customers_by_spend"] == counts["rfm_segments"] == 2
    spend = [r["total_spend"] for r in reports.read_report(spark, str(tmp_path), "customers_by_spend").collect()]
    assert spend == sorted(spend, reverse=True)
