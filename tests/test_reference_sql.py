"""Every job with a reference SQL statement returns the statement's rows, on the regular tables
and on the small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from equiscan.jobs import backtest, inspect, reference_sql, reference_sql_names, refresh, scan, store, streams, universe
from tests.compare import duck, mismatches

MODULES = [scan, inspect, store, refresh, universe, streams, backtest]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    problems = mismatches(job(name)(spark, folder), duck(folder), reference_sql(name))
    assert not problems, problems
