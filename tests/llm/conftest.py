import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def write_documents(folder, texts: list[str | None]) -> str:
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [["north", None][i % 2] for i in range(len(texts))], pa.string()
        ),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 80),
        generate_text(1, 80),
        generate_text(2, 20_000),
    ]
    return write_documents(tmp_path_factory.mktemp("odd_corpus"), texts)


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("no_corpus")
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    pq.write_table(embeddings_schema.empty_table(), folder / "embeddings.parquet")
    return write_documents(folder, [])
