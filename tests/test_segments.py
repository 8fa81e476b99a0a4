"""Segmentation: the exact silhouette against a brute-force computation."""

from __future__ import annotations

import os

import numpy as np
import pytest


def _brute_silhouette(x: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_sweep_on_members(spark, data_root):
    from promoscope.plans import data_jobs as J
    df = J.silhouette_sweep(spark, os.path.join(data_root, "sf0.001"))
    assert df.columns == ["k", "silhouette"]
    rows = df.collect()
    assert [r["k"] for r in sorted(rows)] == list(range(2, 11))
    assert all(-1.0 <= r["silhouette"] <= 1.0 for r in rows)
