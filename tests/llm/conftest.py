import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_rows


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a documents DataFrame from records or texts. Texts get sequential IDs."""

    def make_documents_df(rows, partitions=3):
        records = [
            row if isinstance(row, dict) else {"doc_id": n, "text": row}
            for n, row in enumerate(rows)
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
        ).coalesce(partitions)

    return make_documents_df


@pytest.fixture(scope="session")
def odd_docs(documents):
    """Return the edge-case documents, with extra columns that collide with the operators' internal column names."""
    names = "key words lines position label weight count row size copies change bitmap toxicity fingerprint n_lines a.b"
    return documents(make_edge_case_rows()).selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in names.split()]
    )


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample documents as a pandas DataFrame indexed by ``doc_id``."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").to_pandas().set_index("doc_id")
    )


@pytest.fixture(scope="session")
def odd_dir(corpus_dir, tmp_path_factory):
    """Return a directory containing the sample documents, followed by the edge-case rows with unique IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    sample = pq.read_table(f"{corpus_dir}/documents.parquet")
    extra_rows = [
        row | {"doc_id": 10_000 + n} for n, row in enumerate(make_edge_case_rows())
    ]
    pq.write_table(
        pa.Table.from_pylist(sample.to_pylist() + extra_rows, DOCUMENT_SCHEMA),
        output_dir / "documents.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "Set TOKENIZER_DIR to the folder of tokenizer files."
    )
