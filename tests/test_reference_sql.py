"""Every job with reference SQL must return exactly what the SQL returns.

The jobs run on the smallest generated tables and on the small table copy
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from promoscope.plans import data_jobs as J
from promoscope.plans import member_reports as M
from promoscope.plans import offer_reports as R
from promoscope.plans.reference_sql import ORACLES

from .compare import assert_same


def _job(name):
    for module in (R, M, J):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert_same(_job(name)(spark, data_dir), data_dir, ORACLES[name])
