"""Every query that has reference SQL returns exactly what the SQL returns, on clean and odd tables."""

from __future__ import annotations

import pytest

from creditflow.plans import analytics, documents, factsheets, intake, models, quality, scoring, streams
from creditflow.plans.oracles import oracle_queries

from tests.compare import assert_same_rows

QUERY_MODULES = [analytics, documents, factsheets, intake, models, quality, scoring, streams]


def query_function(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    result = query_function(name)(spark, data_dir)
    assert_same_rows(result, data_dir, oracle_queries()[name])
