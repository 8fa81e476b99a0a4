"""Cases in which a member, a change or a new file must not get lost."""

import ast
import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from promoscope.functions import literals
from promoscope.functions.bands import equal_width_bin
from promoscope.operators import impute, integrity
from promoscope.plans.sinks import input_version

MEMBER = "customer_id string, gender string, age double, income double"


def test_every_member_is_repaired(spark):
    nan = float("nan")
    rows = [(f"m{i}", "F", 30.0 + i, 40_000.0 + 1000 * i) for i in range(20)]
    rows += [("nan", None, 118.0, nan), ("none", None, None, None), ("young", "M", 5.0, 50_000.0)]
    out = {r["customer_id"]: r for r in impute.clean_customers(spark.createDataFrame(rows, MEMBER), num_trees=3).collect()}
    assert len(out) == len(rows)
    for r in out.values():
        assert r["gender"] in ("F", "M") and 18 <= r["age"] <= 100 and 40_000 <= r["income"] <= 59_000


def test_members_stay_when_nothing_is_known(spark):
    rows = [("a", None, 118.0, None), ("b", None, None, None)]
    out = impute.clean_customers(spark.createDataFrame(rows, MEMBER), num_trees=3).collect()
    assert sorted(map(tuple, out)) == [("a", None, None, None), ("b", None, None, None)]


def test_long_chain_of_key_changes(spark):
    day = datetime(2026, 1, 1)
    changes = [(f"k{i}", f"k{i + 1}", day + timedelta(hours=i)) for i in range(70)]
    fate = integrity.resolve_key_changes(
        spark.createDataFrame([("k0",)], "id string"), spark.createDataFrame(changes, "id string, new string, at timestamp"),
        "id", "new", "at")
    assert [tuple(r) for r in fate.collect()] == [("k0", "k70", False)]


def test_nested_file_of_equal_length_is_a_new_version(spark, tmp_path):
    part = tmp_path / "table" / "day=1" / "part"
    part.parent.mkdir(parents=True)
    part.write_text("aaaa")
    before = input_version(spark, [str(tmp_path / "table")])
    part.write_text("bbbb")
    os.utime(part, (1, 1))
    assert input_version(spark, [str(tmp_path / "table")]) != before


def test_values_lie_between_the_edges_of_their_bin(spark):
    rng = random.Random(3)
    rows = [(x, lo, hi) for lo, hi in [(18.0, 62.0), (0.0, 1.0), (0.1, 0.7)] + [(rng.random(), rng.uniform(2, 90)) for _ in range(30)]
            for x in [lo, hi, *(lo + k * ((hi - lo) / 20) for k in range(1, 20)), 51.0] if lo <= x <= hi]
    df = spark.createDataFrame(rows, "x double, lo double, hi double")
    for r in df.withColumn("bin", equal_width_bin(F.col("x"), F.col("lo"), F.col("hi"), 20)).collect():
        width = (r.hi - r.lo) / 20
        assert r.lo + (r.bin - 1) * width <= r.x and (r.bin == 20 or r.x < r.lo + r.bin * width), r


def test_payloads_with_containers_in_other_keys(spark):
    texts = ["{'amount': 5, 'tags': ['a', 'b']}", "{'x': {'y': (1, [2, 3])}, 'amount': 2.5}", "{'amount': '3.10', 'e': []}",
             "{'t': '[', 'amount': 7}", "{'amount': 1_000}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.when(literals.is_dict_literal(F.col("t")), literals.number_entry(F.col("t"), "amount"))).collect()]
    assert got == [float(ast.literal_eval(t)["amount"]) for t in texts]
    odd = spark.createDataFrame([("{'amount': '1.0d'}",), ("{'amount': [5}",)], "t string")
    assert [r[0] for r in odd.select(F.when(literals.is_dict_literal(F.col("t")), literals.number_entry(F.col("t"), "amount"))).collect()] == [None, None]
