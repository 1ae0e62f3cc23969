"""Physical plans of the flagship job: JVM-only, one ticket scan, no pair products."""

from __future__ import annotations

import pytest

from blockface.plans import matching, report


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def flagship_plan(spark, tables):
    return plan_text(report.segment_yearly_counts(spark, tables))


def test_no_python_evaluation(flagship_plan):
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in flagship_plan


def test_no_cartesian_or_nested_loop_join(flagship_plan):
    assert "CartesianProduct" not in flagship_plan
    assert "BroadcastNestedLoopJoin" not in flagship_plan


def test_tickets_scanned_once_with_four_columns(flagship_plan):
    scans = [line for line in flagship_plan.splitlines() if "tickets.parquet" in line]
    assert len(scans) == 1
    assert "issue_date" in scans[0] and "street_name" in scans[0] and "summons_number" not in scans[0]


def test_match_is_one_keyed_join(spark, tables):
    plan = plan_text(matching.match_addresses(spark, tables))
    joins = [line for line in plan.splitlines() if "Join" in line and "Exchange" not in line]
    assert len(joins) == 1
    assert "cls" in joins[0] and "side" in joins[0]


def test_top_segments_limit_runs_before_the_shuffle(spark, tables):
    df = report.top_segments_per_year(spark, tables)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_a_busy_street_spreads_over_many_join_keys(spark):
    from pyspark.sql import functions as F

    from blockface.operators.matching import keyed_houses, match_addresses
    from blockface.operators.report import segment_yearly_counts

    # Made-up data: one street holds nearly all tickets, 40 blocks of 100 numbers.
    rows = [(f"01/{1 + i % 28:02d}/2016", "NY", str(1 + i % 3999), "BUSY WAY") for i in range(6000)]
    rows += [("01/02/2016", "NY", "5", "QUIET LN")]
    tickets = spark.createDataFrame(rows, "issue_date STRING, violation_county STRING, house_number STRING, street_name STRING")
    segs = [(str(b), "Busy Way", "BUSY WAY", "1", str(b * 100 + 1), str(b * 100 + 99), str(b * 100), str(b * 100 + 98)) for b in range(40)]
    segs.append(("q", "Quiet Lane", "QUIET LN", "1", "1", "99", "2", "98"))
    segments = spark.createDataFrame(
        segs,
        "physicalid STRING, full_stree STRING, st_label STRING, borocode STRING, "
        "l_low_hn STRING, l_high_hn STRING, r_low_hn STRING, r_high_hn STRING",
    )
    from blockface.operators.tickets import clean_ticket_records, count_by_address_year

    counts = count_by_address_year(clean_ticket_records(tickets))
    keys = keyed_houses(counts).where(F.col("street") == "BUSY WAY").select("cls", "side", "bucket").distinct().count()
    assert keys >= 60
    report = {r["physicalid"]: r["count_2016"] for r in segment_yearly_counts(tickets, segments).collect()}
    assert sum(report.values()) == 6001
    assert report["q"] == 1
    assert all(v > 0 for v in report.values())
