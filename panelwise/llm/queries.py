"""Predefined `(spark, folder)` queries that run each operator on a full table with its defaults."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import (
    maxscore,
    packing,
    quality,
    repeats,
    sentence_pieces,
    simhash,
    wordpiece,
)
from panelwise.llm.byte_bpe import ByteBpe
from panelwise.llm.frames import text_bytes
from panelwise.llm.language import LanguageIdentifier
from panelwise.llm.pitman_yor.model import PitmanYorModel
from panelwise.llm.vocabularies import vocabulary_path
from panelwise.sources.tables import read_table

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on six of seven folds."""
    docs = _read_documents(spark, folder).withColumn("held_out", _is_held_out(7, 2))
    model = PitmanYorModel.fit(docs.filter("NOT held_out"))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores_df = model.score(docs, keep=["doc_id", "held_out"])
    count_cols = ["n_tokens", "n_known", train_tokens]
    return scores_df.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, base check result and overall quality filter result."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality.apply_quality_rules(
        _read_documents(spark, folder), measures=measures
    )
    is_repetitive = (
        100 * quality_df.n_repeat_words
        > quality.MAX_REPEATED_PERCENT * quality_df.n_words
    )
    base_failed = (quality_df.n_words < quality.MIN_WORDS) | is_repetitive
    return quality_df.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position."""
    tokenizer = ByteBpe.from_file(vocabulary_path(BYTE_BPE_FILE, tokenizers))
    chunks_df = packing.chunk_documents(_read_documents(spark, folder), tokenizer)
    chunks_df = chunks_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"
    )
    return packing.pack(chunks_df, max_padding=packing.MAX_PADDING, keep_ids=False)


def word_piece_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    path = vocabulary_path(SENTENCEPIECE_FILE, tokenizers)
    automaton = wordpiece.WordPieceAutomaton.from_sentencepiece(path)
    return wordpiece.count_tokens(_read_documents(spark, folder), automaton).drop(
        "text"
    )


def sentence_piece_ids(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    path = vocabulary_path(SENTENCEPIECE_FILE, tokenizers)
    encoded_df = sentence_pieces.encode(
        _read_documents(spark, folder), path, verify=True
    )
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(_read_documents(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a neural network trained on two of three folds."""
    docs = _read_documents(spark, folder, "lang").withColumn(
        "held_out", _is_held_out(3, 1)
    )
    identifier = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return identifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbors of every 100th embedding by quantized inner product."""
    vector = maxscore.quantise(F.col("embedding"), 1_024).alias("vector")
    vectors_df = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return maxscore.top_matches(vectors_df.filter("vec_id % 100 = 0"), vectors_df, k=10)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return removal counts and a hash of the remainder."""
    n_bytes = F.length(text_bytes("text")).cast("long")
    return repeats.remove_duplicate_substrings(
        _read_documents(spark, folder), width=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text", *more)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag rows in `fold`, based on the CRC-32 of the ID string. Null IDs are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
