"""Test jobs against their reference SQL in DuckDB, where available, and all jobs on empty tables."""

import duckdb
import pytest

from tests.llm.made_up import create_corpus_df
from tests.support import assert_same_rows
from touchline.catalog import has_sql, sql
from touchline.llm.__main__ import COMMANDS
from touchline.llm.tables import CORPUS_TABLES


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table_name in CORPUS_TABLES:
        create_corpus_df(spark, table_name, []).write.parquet(
            f"{corpus_dir}/{table_name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", [job for job in COMMANDS if has_sql(job.__name__)])
def test_job_matches_reference_sql(spark, data, job):
    connection = duckdb.connect()
    for table_name in CORPUS_TABLES:
        connection.read_parquet(f"{data}/{table_name}.parquet").create_view(table_name)
    sql_result = connection.sql(sql(job.__name__))
    expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    assert expected
    assert_same_rows(job(spark, data), expected)


@pytest.mark.parametrize("job", COMMANDS)
def test_job_returns_no_rows_for_empty_tables(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
