"""Run every query on the sample, edge-case and empty season datasets.

Queries with a reference SQL statement must match its result. The others have dedicated tests.
"""

import pytest

from panelscore.queries import sql
from panelscore.queries.catalog import QUERIES
from tests.compare import assert_same_table


@pytest.fixture(scope="module", autouse=True)
def start_selected_queries(request):
    for item in request.session.items:
        if item.module is request.module:
            params = item.callspec.params
            request.getfixturevalue(params.get("season", "empty")).start(params["name"])


@pytest.mark.parametrize("name", QUERIES)
def test_query_result(season, name):
    result = season.result(name)
    assert result.num_rows > 0
    if sql.has_statement(name):
        assert_same_table(result, season.stated(name))


@pytest.mark.parametrize("name", QUERIES)
def test_query_result_on_empty_input(empty, name):
    if sql.has_statement(name):
        assert_same_table(empty.result(name), empty.stated(name))
    else:
        assert empty.result(name).num_rows == 0
