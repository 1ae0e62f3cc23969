"""Edge cases of CSV fields, stored contributions, integers, borough codes and shared folders."""

from __future__ import annotations

import csv as python_csv

import pytest
from helpers import as_set
from pyspark.sql import functions as F

from blockface.functions.numbers import integer_value
from blockface.operators.segments import decode_boroughs
from blockface.session import checkpoint_dir
from blockface.sources.contributions import read_summed, write_contribution

LINES = [",a,b", '"",a,b', ",", ",,", "a", "a,", '"x, ""y""",,z', ',"a,b",', 'a"b,c']


def test_a_contribution_without_rows_replaces_the_old_one(spark, scratch):
    table, rows = f"{scratch}/table", spark.createDataFrame([("a", 5)], "k string, n long")
    write_contribution(rows.limit(0), table, "first.csv")
    assert read_summed(spark, table, ["k"], ["n"]).count() == 0
    write_contribution(rows, table, "first.csv")
    write_contribution(rows, table, "second.csv")
    write_contribution(rows.limit(0), table, "first.csv")
    assert as_set(read_summed(spark, table, ["k"], ["n"])) == {("a", 5)}


def test_an_integer_has_no_line_break(spark):
    got = spark.createDataFrame([("12",), ("12\n",)], "x string").select(integer_value(F.col("x"))).collect()
    assert [r[0] for r in got] == [12, None]


def test_a_bad_borough_code_fails_even_when_only_counted(spark):
    rows = spark.createDataFrame([("1", "1"), ("2", None)], "physicalid string, borocode string")
    with pytest.raises(Exception, match="(?i)boro"):
        decode_boroughs(rows).count()


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)
        getConf = staticmethod(lambda: {})

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(Session)
