"""Test that every query with an SQL definition returns exactly the same result as that SQL."""

from cellwake.plans import catalog
from tests.city import covers_queries
from tests.compare import assert_same_table


@covers_queries(*catalog.build_sql_definitions())
def test_query_matches_sql_definition(city, query):
    assert_same_table(city.table(query), city.defined(query))
