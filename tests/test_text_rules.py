"""Hand-written cases of the text rules, independent of the patterns in the library."""

import datetime

import pytest
from pyspark.sql import functions as F

from citylake.functions.occurrence import occurrence_time
from citylake.functions.parsing import integer_text, is_integer_text, plain_decimal, whole_date
from citylake.operators.components import connected_components
from citylake.operators.joins import lookup_join
from citylake.plans.reviews import clean_text
from citylake.sources.landing import _records


@pytest.mark.parametrize(("rule", "cases"), [
    (is_integer_text, {"7": True, "-7": True, "7\n": False, "+7": False, " 7": False, "": False, None: False}),
    (integer_text, {"007": 7, "7\n": None, "7.0": None}),
    (plain_decimal, {" 1.5 ": 1.5, "1.": None, ".5": None, "1e3": None, "-2": -2.0}),
    (whole_date, {"2024-02-29": datetime.date(2024, 2, 29), "2024-01-01junk": None, "2024-01-01\n": None, "2023-02-29": None}),
    (lambda t: F.date_format(occurrence_time(F.lit("2024-05-06"), t), "HH:mm"), {"845": "08:45", "12\n": None, "1260": None, " 5 ": "00:05"}),
    (clean_text, {"a<br>b<BR/>c<br />d": "a b c d", "a<br >b": "a<br >b", " \n ": None}),
])
def test_text_rule(spark, rule, cases):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(cases)], "t string, i int")
    got = [r[0] for r in rows.select(rule(F.col("t")).alias("v"), "i").orderBy("i").collect()]
    assert got == list(cases.values())


def test_a_very_long_field_is_read():
    assert next(_records(["a," + "x" * 200_000])) == ["a", "x" * 200_000]


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(300).withColumnRenamed("id", "node")
    edges = spark.range(299).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert connected_components(nodes, edges).select("component").distinct().collect() == [(0,)]


def test_many_equally_hot_keys_lose_no_row(spark):
    big = spark.range(20_000).select((F.col("id") % 100).alias("k"), "id")
    lookup = spark.range(100).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    joined = lookup_join(big, lookup, ["k"], "inner", max_broadcast_rows=0)
    assert joined.where("v = 2 * k").count() == 20_000
