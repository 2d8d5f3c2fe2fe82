"""Compare each query with its reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from gradelake.plans.registry import get_all_queries
from tests.builders import write_tables
from tests.comparison import assert_matches_sql, find_reference_sql_name
from tests.odd_tables import EdgeCaseTables

QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if find_reference_sql_name(name)
}

# Run the edge-case tables through the large-data code paths, with non-default session settings.
NON_DEFAULT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|Python|InPandas|ExistingRDD"
)


def check(spark, name, folder):
    result_df = QUERIES[name](spark, str(folder))
    assert_matches_sql(result_df, name, folder)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(
        result_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture(scope="module", params=["ordinary", "hostile", "empty"])
def checks(request, spark, data_dir, tmp_path_factory):
    """Yield a future for each selected query's check, keyed by query name.

    The checks run concurrently because a single query leaves cores idle.
    """
    session, folder = spark.newSession(), data_dir / "sf0.01"
    if request.param == "hostile":
        folder = write_tables(
            tmp_path_factory.mktemp("hostile"), EdgeCaseTables(seed=1).build()
        )
        for setting, value in NON_DEFAULT_SETTINGS.items():
            session.conf.set(setting, value)
    elif request.param == "empty":
        folder = write_tables(tmp_path_factory.mktemp("empty"), {})
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
        and item.callspec.params["checks"] == request.param
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check, session, name, folder) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in get_all_queries().values())
