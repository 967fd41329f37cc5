"""Every job with reference SQL returns the same bag of rows as DuckDB."""

from __future__ import annotations

import inspect

import pytest

from streamlens.plans import delivery, messages, readings, reports, text
from tests.frames import bag_difference, duck, duck_rows, spark_rows


def _jobs():
    for module in (readings, messages, text, delivery, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__:
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                yield pytest.param(fn, sql, id=name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job, sql", list(_jobs()))
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(job(spark, data_dir))
    expected = duck_rows(duck(data_dir), sql)
    assert bag_difference(got, expected) is None
