"""Every query that has an SQL definition returns exactly what that definition does."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from panelrisk.plans import definitions
from panelrisk.plans.book import LoanBook
from panelrisk.plans.catalog import catalog
from tests.books import make_dirty_book
from tests.compare import assert_same_rows, run_reference_sql

QUERIES = {
    name: query for name, query in catalog().items() if name in definitions.SQL_FILES
}


@pytest.fixture(scope="module")
def books(small_book, tmp_path_factory):
    return {
        "plain": small_book,
        "rough": make_dirty_book(small_book, tmp_path_factory.mktemp("rough")),
    }


@pytest.fixture(scope="module")
def results(request, spark, books):
    """The selected queries, started several at a time: on tables this small Spark mostly waits."""

    def run(name: str, book: str):
        return QUERIES[name](spark, books[book]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if getattr(item, "function", None) is test_query_matches_its_definition
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {(case["name"], case["book"]): pool.submit(run, **case) for case in cases}
        pool.shutdown(cancel_futures=True)


def test_the_rough_book_takes_the_paths_for_skew(spark, books):
    plain, rough = (LoanBook(spark, books[name]) for name in ("plain", "rough"))
    assert not plain.hot.hashes and plain.second_source.many is None
    assert len(rough.hot.hashes) == 1 and rough.second_source.many is not None


@pytest.mark.parametrize("book", ["plain", "rough"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_definition(results, books, name, book):
    expected = run_reference_sql(name, books[book])
    assert expected.num_rows > 0
    assert_same_rows(results[name, book].result(), expected)
