"""Compare each SQL-expressible report with its reference SQL on sample data plus edge cases."""

import pytest

from fluvane.llm import queries, sql
from tests.llm.support import EDGE_CASE_DOCUMENTS, run_sql, write_corpus
from tests.support import assert_same_table, read_table_rows


@pytest.fixture(scope="module")
def data_dir(spark, medium_dir, tmp_path_factory):
    edge_case_rows = {
        "documents": EDGE_CASE_DOCUMENTS,
        "pages": [(None, None), (1, "no url"), (2, "http://Example.NET/en/?x")],
        "benchmark": [(100, "Same ROW"), (101, None), (None, "another")],
    }
    tables = {name: read_table_rows(medium_dir, name) for name in edge_case_rows}
    augmented = {
        name: [*rows, rows[5], *edge_case_rows[name]] for name, rows in tables.items()
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), **augmented)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, sql.SUBSTRING_DEDUP),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (queries.url_verdicts, sql.URL_VERDICTS),
    ],
    ids=["substrings", "contamination", "near duplicates", "urls"],
)
def test_report_matches_reference_sql(spark, data_dir, query, statement):
    assert_same_table(query(spark, data_dir).toArrow(), run_sql(data_dir, statement))
