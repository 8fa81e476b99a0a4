"""Column functions checked against plain Python, independently of the
reference SQL (which uses the same integer rounding formula)."""

from __future__ import annotations

import ast
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from promoscope.functions import literals as L
from promoscope.functions.metrics import ratio_pct


def _expected(n, d, places, on_zero):
    if d == 0:
        return on_zero
    q = Decimal(n) * 100 / Decimal(d)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_ratio_pct_rounds_half_away_from_zero(spark):
    # ties (1/8 = 12.5 %, 1/16 = 6.25 %), negatives, zero denominators, large sums
    pairs = [(1, 2), (1, 3), (2, 3), (1, 8), (1, 16), (3, 16), (-1, 8), (-7, 3), (0, 5), (5, 0),
             (275, 371), (186, 275), (123456789012, 987654321), (10 ** 15, 3), (7, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    for places, on_zero in ((2, None), (0, 0.0), (4, None)):
        got = df.select("n", "d", ratio_pct(F.col("n"), F.col("d"), on_zero=on_zero, places=places)
                        .alias("r")).collect()
        for row in got:
            assert row["r"] == _expected(row["n"], row["d"], places, on_zero), (row, places)


#: Made-up payloads with rare forms of Python literals.
PAYLOADS = [
    "{'offer id': 'a1', 'offer id': None}", "{'offer id': None, 'offer id': 'a2'}", "{'offer id': 'a3', 'offer id': ['x']}",
    r"{'offer id': 'it\'s'}", r'{"offer id": "say \"hi\" \\ there"}', r"{'offer id': 'back\\\'slash'}", "{'offer id': 'mixed \"quotes\"'}",
    "{'other': b'\\x00', 'offer id': 'a4'}", "{u'offer id': u'a5', 'raw': r'\\d'}", "{'offer id': b'a6'}", "{'offer id': 12}",
    "{'text': \"'offer id': 'no'\", 'offer id': 'a7',}", "{'nested': {'offer id': 'no'}, 'offer id': 'a8'}", "{'offer id': }", "junk", "",
    "{'amount': 3, 'amount': None}", "{'amount': None, 'amount': '4.5'}", "{'amount': 5, 'amount': [1]}", "{'amount': 1_000.5, 'b': b'x'}", "{'amount': ' 7 '}",
]


def test_payloads_are_read_as_python_does(spark):
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "i int, p string")
    ok = L.is_dict_literal(F.col("p"))
    got = rows.select("i", F.when(ok, L.string_entry(F.col("p"), "offer id")), F.when(ok, L.number_entry(F.col("p"), "amount"))).collect()
    for i, text, number in got:
        try:
            value = ast.literal_eval(PAYLOADS[i])
        except (SyntaxError, ValueError):
            assert (text, number) == (None, None)
            continue
        offer, amount = value.get("offer id"), value.get("amount")
        assert text == (offer if isinstance(offer, str) else ""), PAYLOADS[i]
        assert number == (float(amount) if isinstance(amount, (int, float, str)) else None), PAYLOADS[i]
