"""Every job that has a DuckDB statement must return exactly what the statement returns."""

import pytest

from compare import compare, duck
from sessionlens.plans import event_features, labels_eval, raw_ingest, source_checks, training_jobs
from sessionlens.plans import sql as expected_sql

MODULES = (event_features, labels_eval, raw_ingest, source_checks, training_jobs)


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", expected_sql.names())
def test_matches_expected_sql(spark, sf001, name):
    ok, msg = compare(job(name)(spark, sf001), duck(sf001), expected_sql.load(name))
    assert ok, msg


@pytest.mark.parametrize("name", expected_sql.names())
def test_matches_expected_sql_on_odd_rows(spark, odd, name):
    ok, msg = compare(job(name)(spark, odd), duck(odd), expected_sql.load(name))
    assert ok, msg
