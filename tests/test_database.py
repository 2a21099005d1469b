"""Tests for running ad hoc SQL against the warehouse."""

import pytest

from tests import shop
from tests.shop import fact
from tests.support import rows
from tillstar.errors import StatementError
from tillstar.operators.statements import run_select
from tillstar.schemas import STAR_TABLES


def test_statements_are_isolated_per_star_and_leave_no_temp_views(spark):
    small, large = (shop.star(spark, map(fact, range(size))) for size in (1, 3))
    statement = "WITH f AS (SELECT * FROM fact_sales) SELECT count(*), '{x}', :tag FROM f -- all"
    results = [
        run_select(star, f"{statement}\n;", {"tag": 7}) for star in (small, large)
    ]
    assert [rows(result) for result in results] == [[(1, "{x}", 7)], [(3, "{x}", 7)]]
    assert not spark.catalog.tableExists("fact_sales")


@pytest.mark.parametrize(
    "statement", ["SELECT nope FROM fact_sales", "SELEC 1", "DROP TABLE t"]
)
def test_rejects_invalid_and_non_select_statements(spark, statement):
    with pytest.raises(StatementError, match="Cannot run the statement"):
        run_select(shop.star(spark, []), statement)
