"""Tests that each query with a reference SQL statement returns the same result as that SQL.

The edge-case tables run with broadcast joins disabled to exercise the code paths for large inputs.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import made_up
from tests.comparing import assert_matches_sql_file
from zonelake.catalogue import all_queries
from zonelake.statements import list_statement_files

QUERIES_WITH_SQL = {
    name: query
    for name, query in all_queries().items()
    if name in list_statement_files()
}
ORDERED_QUERIES = {
    "monthly_revenue",
    "revenue_in_display_range",
    "top_orders",
    "top_products",
    "top_k",
    "sort_ascending",
    "holidays_by_category",
    "holidays_by_state",
    "holidays_by_month",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {
        "sample": f"{data_root}/sf0.01",
        "odd": made_up.write_data_dir(
            tmp_path_factory.mktemp("odd"), made_up.edge_case_tables()
        ),
        "empty": made_up.write_data_dir(tmp_path_factory.mktemp("empty"), {}),
    }

    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def compare(name, tables):
        result_df = QUERIES_WITH_SQL[name](
            no_broadcast_spark if tables == "odd" else spark, data_dirs[tables]
        )
        assert_matches_sql_file(
            result_df, data_dirs[tables], name, ordered=name in ORDERED_QUERIES
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.nodeid].result()
