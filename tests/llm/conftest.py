"""Fixtures for a small corpus with edge-case rows, and for empty tables with the same schemas."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def tables(small_dir):
    return corpus.load_tables_with_edge_cases(small_dir)


@pytest.fixture(scope="session")
def texts(tables):
    return {row["doc_id"]: row["text"] or "" for row in tables["documents"]}


@pytest.fixture(scope="session")
def corpus_dir(tables, small_dir, tmp_path_factory):
    return _write_tables(tables, small_dir, tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def empty_corpus_dir(tables, small_dir, tmp_path_factory):
    return _write_tables(
        dict.fromkeys(tables, []), small_dir, tmp_path_factory.mktemp("empty-corpus")
    )


def _write_tables(tables, small_dir, output_dir):
    for name, rows in tables.items():
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
