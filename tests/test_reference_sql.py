"""Every job with reference SQL returns exactly what DuckDB computes from the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import tidemark.plans
from oracle import assert_same


def _pairs():
    out = []
    for info in pkgutil.iter_modules(tidemark.plans.__path__):
        mod = importlib.import_module(f"tidemark.plans.{info.name}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(mod, f"{name[:-4].lower()}_job", None)
                if job is not None:
                    out.append(pytest.param(job, getattr(mod, name), id=name[:-4].lower()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), tables, sql)
