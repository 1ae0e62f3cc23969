"""Approximate jobs stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os

import duckdb

from pyspark.sql import functions as F

from blockface.plans import inputs, report, tickets, year_spans


def test_distinct_addresses_within_tolerance(spark, tables):
    approx = {(r["county"], r["year"]): (r["tickets"], r["addresses"]) for r in
              tickets.approx_distinct_addresses_by_county_year(spark, tables).collect()}
    exact = inputs.clean(spark, tables).groupBy("county", "year").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("house_number", "street").alias("addresses"))
    exact = {(r["county"], r["year"]): (r["tickets"], r["addresses"]) for r in exact.collect()}
    assert approx.keys() == exact.keys()
    within5 = 0
    for key, (n, d) in exact.items():
        assert approx[key][0] == n
        err = abs(approx[key][1] - d) / max(d, 1)
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_quartiles_within_rank_tolerance(spark, tables):
    long = report._county_year_counts(spark, tables)
    groups = {}
    for r in long.collect():
        groups.setdefault((r["county"], r["year"]), []).append(r["tickets"])
    got = {(r["county"], r["year"]): r for r in report.approx_segment_count_quartiles(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["segments"] == n
        slack = math.ceil(0.01 * n)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            rank = math.ceil(p * n)
            allowed = {values[i - 1] for i in range(max(1, rank - slack), min(n, rank + slack) + 1)}
            assert got[key][name] in allowed, (key, name)


def test_year_spans_within_tolerance(spark, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW tickets AS SELECT * FROM '{os.path.join(tables, 'tickets.parquet')}'")
    exact = {r[:3]: r[3:] for r in con.execute(year_spans.EXACT_ADDRESSES_BY_YEAR_SPAN).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in year_spans.distinct_addresses_by_year_span(spark, tables).collect()}
    assert got.keys() == exact.keys()
    errors = []
    for key, (n, addresses) in exact.items():
        assert got[key][0] == n
        errors.append(abs(got[key][1] - addresses) / addresses)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_a_delivery_stored_again_replaces_its_summaries(spark, scratch):
    row = "house_number string, street string, county string, year string"
    first = spark.createDataFrame([("1", "2 ST", "NY", "2015"), ("12", " ST", "NY", "2016")], row)
    second = spark.createDataFrame([("1", "2 ST", "NY", "2016"), ("9", "A", "NY", "2016 12:00")], row)
    year_spans.store_address_summaries(first, scratch, "a")
    year_spans.store_address_summaries(second, scratch, "b")
    year_spans.store_address_summaries(second, scratch, "b")
    spans = {(r["first_year"], r["last_year"]): (r["tickets"], r["addresses"]) for r in
             year_spans.read_year_spans(spark, scratch).collect()}
    # Every span that holds 2015 or 2016, and none from 2017 on.
    assert set(spans) == {(a, b) for a in (2015, 2016) for b in range(2015, 2020) if a <= b}
    assert spans[2015, 2015] == (1, 1) and spans[2016, 2019] == (2, 2) and spans[2015, 2016] == (3, 2)
