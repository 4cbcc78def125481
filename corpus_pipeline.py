"""A five-stage pipeline from raw documents to packed training sequences.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of name. Each handles nulls in any column,
duplicate rows and empty input.

    python corpus_pipeline.py tables/ out/corpus
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.byte_bpe import ByteBpe
from panelwise.llm.language import UNDETERMINED, LanguageIdentifier
from panelwise.llm.packing import MAX_PADDING, chunk_documents, pack
from panelwise.llm.quality import apply_quality_rules
from panelwise.llm.repeats import remove_duplicate_substrings
from panelwise.llm.simhash import near_duplicate_groups
from panelwise.llm.twins import split_duplicates
from panelwise.llm.vocabularies import vocabulary_path
from panelwise.session import build_session
from panelwise.sources.storage import (
    Workspace,
    claim_folder,
    materialise,
    publish_if_absent,
)
from panelwise.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5
# Approximate lower bound for a 50-word passage, which is typically about 300 bytes.
PASSAGE_BYTES = 256


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return (
        apply_quality_rules(_nest_document(docs, "text")).filter("kept").select("doc.*")
    )


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not mostly in one known language.

    The language identifier is trained on the labelled documents. If there are none, the language
    check is skipped and every document that contains a letter is kept.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        identifier.predict(_nest_document(docs, "text"))
        .filter(is_confident)
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest `doc_id` (nulls last) in each SimHash group.

    Ties on id are broken by a checksum of the text. Rows with the same id and text are
    deduplicated first, so that the join back to the texts has no hot key.
    """
    is_null_id = F.isnull("doc_id").alias("unknown")
    checksum = F.xxhash64("text").alias("checksum")
    df = split_duplicates(
        _nest_document(docs, "doc_id", "text"), "doc_id", "text"
    ).distinct
    df = df.withColumn("identity", F.struct(is_null_id, "doc_id", checksum))
    groups = near_duplicate_groups(df.select("identity", "text"), key="identity")
    canonical_keys = groups.filter("identity = component_id").select("identity")
    return df.join(canonical_keys, "identity", "left_semi").select("doc.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least `PASSAGE_BYTES` and recompute `n_chars`.

    Documents left empty by the removal are dropped. Those with no removed spans are unchanged.
    """
    updates = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text")}
    updated_doc = F.col("doc")
    for name in updates.keys() & docs.columns:
        updated_doc = updated_doc.withField(
            name, updates[name].cast(docs.schema[name].dataType)
        )
    is_unchanged = F.size("removed_spans") == 0
    df = remove_duplicate_substrings(
        _nest_document(docs, "doc_id"), PASSAGE_BYTES, text="doc.text"
    )
    df = df.filter(is_unchanged | (F.col("kept_text") != ""))
    return df.select(
        F.when(is_unchanged, df.doc).otherwise(updated_doc).alias("doc")
    ).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 1,024-token sequence."""
    tokenizer = ByteBpe.from_file(vocabulary_path("byte_bpe_50k.json"))
    return pack(
        chunk_documents(docs.select("doc_id", "text"), tokenizer),
        max_padding=MAX_PADDING,
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unclear_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's `documents`, staging results as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in STAGES[:-1]:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return materialise(STAGES[-1][1](spark, docs, sf_dir))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in `output` so that an interrupted run can resume."""
    docs = read_table(spark, sf_dir, "documents")
    claim_folder(output, docs, ", ".join(name for name, _ in STAGES))
    for name, stage in STAGES:
        docs = publish_if_absent(
            spark, f"{output}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def _nest_document(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` and nest the full row in `doc`, so output columns cannot overwrite it."""
    return docs.select(F.struct("*").alias("doc"), *input_cols)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder for the table of each stage")
    arguments = parser.parse_args()
    run_with_checkpoints(build_session(), arguments.folder, arguments.output)
