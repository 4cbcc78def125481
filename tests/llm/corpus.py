"""Synthetic texts and helpers for small document tables."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelwise.sources.tables import create_local_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "ka ri to mu se na ho yi ke ru ma shi".split(),
    "south": "bla dor fen gul pév qua wiz xel cob jad".split(),
    "east": "да ко ли ме ну ра си ту же ги".split(),
}

# Edge cases: null and empty text, unusual whitespace, multibyte characters and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  Words ",
    "ÉCOLE école İstanbul ǅ ß 123 4.5",
    "no break   em space \x1c unit\x00zero \u0085next",
    "漢字かな交じり文 🙂🙃 👩‍👩‍👧 𝔘𝔫𝔦",
    "it's  they'll\n\n  indented\ttab <|endoftext|> x y x  y",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "a" * 3_000,
    " " * 100 + "far" + " " * 37,
]


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 3)))
        for _ in range(n_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts, with sequential `doc_id` values starting at 0."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(2)


def collect_sorted(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def to_binary_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def read_documents(folder: str) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


def run_sql(sql: str, folder: str, table: str) -> pa.Table:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return pa.table(connection.sql(sql))
