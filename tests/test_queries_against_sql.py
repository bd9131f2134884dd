"""Check that each query with a plain SQL equivalent returns the same columns, types and rows."""

import pytest

from eventmart.catalog import QUERIES
from eventmart.mining import sql as mining
from eventmart.plans import sql as plans
from eventmart.quality import sql as quality
from eventmart.reports import sql as reports
from eventmart.streaming import sql as streaming
from tests.compare import assert_matches_sql

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (plans, quality, reports, streaming, mining)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)
