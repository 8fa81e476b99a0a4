"""Laws of the jobs whose output is random or approximate: imputation keeps
known values and fills inside its bounds, approximate counts and quantiles
stay within their error, k-means labels point at the nearest centroid."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from promoscope.plans import data_jobs as J
from promoscope.plans import member_reports as MR
from promoscope.plans import offer_reports as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _raw_members(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "reward_customers.parquet")).toPandas()


def test_clean_customers_laws(spark, data_dir):
    raw = _raw_members(spark, data_dir).set_index("customer_id")
    out = J.clean_customers(spark, data_dir).toPandas().set_index("customer_id")
    assert sorted(out.index) == sorted(raw.index)
    assert not out[["gender", "age", "income"]].isna().any().any()
    known_gender = raw["gender"].notna()
    assert (out.loc[known_gender[known_gender].index, "gender"] == raw.loc[known_gender, "gender"]).all()
    assert set(out["gender"]) <= set(raw["gender"].dropna())
    kept_age = raw["age"].between(18, 100, inclusive="left")
    assert np.allclose(out.loc[kept_age[kept_age].index, "age"], raw.loc[kept_age, "age"])
    assert out["age"].between(18, 100).all()
    known_income = raw["income"].notna()
    assert np.allclose(out.loc[known_income[known_income].index, "income"], raw.loc[known_income, "income"])
    lo, hi = np.percentile(raw["income"].dropna(), [1, 99])
    filled = out.loc[known_income[~known_income].index, "income"]
    assert ((filled >= lo - 1e-6) & (filled <= hi + 1e-6)).all()


def test_impute_gender_shares(spark, data_dir):
    raw = _raw_members(spark, data_dir).set_index("customer_id")
    out = J.impute_gender(spark, data_dir).toPandas().set_index("customer_id")
    missing = raw.index[raw["gender"].isna()]
    m = len(missing)
    if m == 0:
        return
    observed = raw["gender"].value_counts(normalize=True)
    drawn = out.loc[missing, "gender"].value_counts(normalize=True)
    for g, p in observed.items():
        assert abs(drawn.get(g, 0.0) - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1e-12


def test_impute_gender_ignores_partitioning(spark, data_dir):
    a = J.impute_gender(spark, data_dir).toPandas().sort_values("customer_id").reset_index(drop=True)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = J.impute_gender(spark, data_dir).toPandas().sort_values("customer_id").reset_index(drop=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.equals(b)


def test_approx_reach_within_five_percent(spark, data_dir):
    exact = {r["offer_type"]: r for r in R.reach_by_type(spark, data_dir).collect()}
    approx = {r["offer_type"]: r for r in J.approx_reach_by_type(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for t, e in exact.items():
        for c in ("total_sent", "total_viewed", "total_completed"):
            assert abs(approx[t][c] - e[c]) <= 0.05 * e[c]


def _rank_ok(values, q, got, tol):
    values = np.sort(np.asarray(values))
    n = len(values)
    lo = np.searchsorted(values, got, "left")
    hi = np.searchsorted(values, got, "right")
    target = q * n
    return lo <= target + tol * n and hi >= target - tol * n and got in set(values.tolist())


def test_approx_spend_quantiles_rank_error(spark, data_dir):
    spend = [r["amount_purchased"] for r in MR.customer_spend(spark, data_dir).collect()]
    for r in J.approx_spend_quantiles(spark, data_dir).collect():
        assert _rank_ok(spend, r["q"], r["amount"], 0.01), r


def test_approx_response_quantiles_rank_error(spark, data_dir):
    hours = [r["hours"] for r in J.response_pairs(spark, data_dir).collect()]
    rows = J.approx_response_quantiles(spark, data_dir).collect()
    assert (len(rows) == 0) == (len(hours) == 0)
    for r in rows:
        assert _rank_ok(hours, r["q"], r["hours"], 0.01), r


def test_clusters_are_nearest_centroid(spark, data_dir):
    z = J.standardize_features(spark, data_dir).toPandas().set_index("customer_id")
    lab = J.cluster_customers(spark, data_dir).toPandas().set_index("customer_id")["cluster"]
    x = z.loc[lab.index].to_numpy()
    labels = lab.to_numpy()
    assert set(labels) <= {0, 1, 2, 3}
    centroids = np.vstack([x[labels == c].mean(0) for c in sorted(set(labels))])
    d = ((x[:, None, :] - centroids[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), np.searchsorted(sorted(set(labels)), labels)]
    assert (own <= d.min(1) + 1e-6).all()
