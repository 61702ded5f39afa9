"""Jobs that have a DuckDB statement of their result agree with it."""

import pytest

from tests.compare import diff, duck
from tollgate.plans import decisions, enrichment, features, intake, tables
from tollgate.plans.reference_sql import reference_sql

MODULES = [decisions, enrichment, features, intake, tables]


def job(name):
    for m in MODULES:
        if hasattr(m, f"{name}_job"):
            return getattr(m, f"{name}_job")
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, sf01, name):
    got = job(name)(spark, sf01).toPandas()
    want = duck(sf01, reference_sql()[name])
    assert diff(got, want) == []
