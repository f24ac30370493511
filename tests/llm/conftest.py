import duckdb
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.samples import assert_no_python_udfs
from tests.support import read_rows


@pytest.fixture(scope="session")
def documents(given_dir):
    return {row["doc_id"]: row for row in read_rows(f"{given_dir}/documents.parquet")}


@pytest.fixture(scope="session")
def texts(documents):
    return {doc_id: row["text"] for doc_id, row in documents.items()}


@pytest.fixture(scope="session")
def labels(given_dir):
    return {row["doc_id"]: row for row in read_rows(f"{given_dir}/labels.parquet")}


@pytest.fixture(scope="session")
def corpus_duck(given_dir):
    connection = duckdb.connect(config={"threads": 2})
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{given_dir}/{name}.parquet'")
    return connection


@pytest.fixture
def native_steps(monkeypatch):
    """Fail as soon as a DataFrame written or collected during the test requires a Python worker."""
    write = DataFrame.write.fget
    collect = DataFrame.collect
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: assert_no_python_udfs(df) or write(df))
    )
    monkeypatch.setattr(
        DataFrame, "collect", lambda df: assert_no_python_udfs(df) or collect(df)
    )
