"""Every table job equals its reference SQL run in DuckDB, on the small and the odd tables."""

import os

import pytest

from spinmatch.plans import catalog_jobs, curation_jobs, export_jobs, listening_jobs, report_jobs

from .conftest import data_root
from .oracle import assert_same

MODULES = [catalog_jobs, report_jobs, export_jobs, curation_jobs, listening_jobs]


def _jobs():
    out = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_from_tables"):
                base = name[: -len("_from_tables")]
                sql = getattr(mod, f"{base.upper()}_SQL", None)
                if sql is not None:
                    out.append(pytest.param(getattr(mod, name), sql, id=base))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _jobs())
def test_job_equals_reference_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    assert_same(job(spark, root), root, sql)
