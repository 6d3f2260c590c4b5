"""Test the built-in queries against their reference SQL on shop data, edge cases and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib.resources import files

import pytest

from tests.comparison import assert_matches_sql, get_query_plan
from tests.settings import CLUSTER_LIKE_CONF
from tillroll.queries import all_queries, get_reference_sql
from tillroll.session import changed_settings
from tillroll.sources.scratch import materialize

QUERIES = all_queries()
SQL_QUERY_NAMES = {
    path.name.removesuffix(".sql")
    for path in (files("tillroll.queries") / "sql").iterdir()
} - {"shared_terms"}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "collect_list",
    "collect_set",
)


def assert_scalable(df):
    if not df.isStreaming:
        plan = get_query_plan(df)
        assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@contextmanager
def every_plan_checked(spark):
    """Patch DataFrame actions in all threads to check the query plan before each write, count or collect."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action):
        def check_and_run(df, *args):
            assert_scalable(df)
            return action(df, *args)

        return check_and_run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        for name in ("collect", "count", "isEmpty", "toArrow"):
            patch.setattr(
                dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
            )
        yield


def run_and_check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable(result_df)
    if name in SQL_QUERY_NAMES:
        assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    else:
        result_df.collect()


def run_selected_checks(request, spark, data_dir):
    """Return a future for each selected test in the class. Checks run concurrently because small jobs mostly wait."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_and_check, spark, name, data_dir) for name in names
        }


@pytest.fixture(scope="class")
def on_a_shop(request, spark, small_shop):
    return run_selected_checks(request, spark, small_shop)


@pytest.fixture(scope="class")
def on_awkward_rows(request, spark, awkward_shop):
    with changed_settings(spark, CLUSTER_LIKE_CONF), every_plan_checked(spark):
        return run_selected_checks(request, spark, awkward_shop)


@pytest.fixture(scope="class")
def on_empty_tables(request, spark, empty_shop):
    return run_selected_checks(request, spark, empty_shop)


def test_plan_check_covers_intermediate_tables(spark):
    with every_plan_checked(spark), pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "all-pairs")


def test_every_sql_file_has_a_registered_query():
    assert SQL_QUERY_NAMES <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(SQL_QUERY_NAMES))
class TestOnAShop:
    def test_query(self, on_a_shop, name):
        on_a_shop[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES))
class TestOnAwkwardRows:
    def test_query(self, on_awkward_rows, name):
        on_awkward_rows[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES))
class TestOnEmptyTables:
    def test_query(self, on_empty_tables, name):
        on_empty_tables[name].result()
