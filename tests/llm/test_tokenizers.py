from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from panelwise.llm import queries, sentence_pieces, wordpiece
from panelwise.llm.sentence_pieces import Decoder, Encoder
from panelwise.llm.vocabularies import vocabulary_path
from panelwise.llm.wordpiece import WordPieceAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    read_documents,
    collect_sorted,
    generate_text,
    create_documents_df,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=100, deadline=None, database=None, derandomize=True
)
TEXTS = st.lists(
    st.text(" \nthein=-.é🙂") | st.text(st.characters(codec="utf-8")), max_size=8
)
# Appending these protobuf fields to a model file makes it a unigram model with the same vocabulary.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path() -> str:
    return vocabulary_path(queries.SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def coders(model_path):
    return Encoder(Path(model_path).read_bytes()), Decoder(
        Path(model_path).read_bytes()
    )


def count_greedy_tokens(word: str, vocabulary: set[str]) -> int:
    n_tokens, prefix = 0, ""
    while word:
        match_length = max(
            (n for n in range(1, len(word) + 1) if prefix + word[:n] in vocabulary),
            default=0,
        )
        if not match_length:
            return 0
        word, prefix, n_tokens = word[match_length:], "##", n_tokens + 1
    return n_tokens


@settings(HYPOTHESIS_SETTINGS, max_examples=400)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,5}", fullmatch=True), max_size=14),
    st.sets(st.sampled_from(["a", "b", "##a", "##b"])),
    st.lists(st.text("ab", min_size=1, max_size=14), max_size=10),
)
def test_automaton_token_counts_match_greedy_tokenization(pieces, letters, words):
    automaton = WordPieceAutomaton(pieces | letters)
    assert [*map(automaton.count, words)] == [
        count_greedy_tokens(w, pieces | letters) for w in words
    ]


@pytest.mark.parametrize("tables", ["tiny", "odd_corpus"])
def test_wordpiece_counts_match_tokenizers_library(spark, request, model_path, tables):
    pieces = ["[UNK]", *dict.fromkeys(wordpiece.sentencepiece_word_pieces(model_path))]
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    reference_tokenizer = Tokenizer(
        models.WordPiece(vocabulary, max_input_chars_per_word=10**6)
    )
    reference_tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    data_dir = request.getfixturevalue(tables)
    expected = []
    for doc in read_documents(data_dir):
        encoding = reference_tokenizer.encode(doc["text"] or "")
        expected.append(
            (
                doc["doc_id"],
                len(set(encoding.word_ids)),
                len(encoding),
                encoding.ids.count(0),
            )
        )
    assert collect_sorted(queries.word_piece_counts(spark, data_dir)) == expected


def test_count_tokens_overwrites_conflicting_columns_and_handles_long_words(
    spark, tmp_path
):
    (tmp_path / "pieces.txt").write_text("a\n##a\n##aaab\n")
    automaton = WordPieceAutomaton.from_lines(str(tmp_path / "pieces.txt"))
    docs = create_documents_df(spark, ["a" * 200_000 + "b ab"] * 2).selectExpr(
        "text", "'x' AS n_words"
    )
    counts = wordpiece.count_tokens(docs, automaton).drop("text").collect()
    assert counts == [(2, 199_999, 1)] * 2


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
@example(texts=[text or "" for text in EDGE_CASE_TEXTS])
def test_token_ids_match_sentencepiece_and_round_trip(coders, library, texts):
    encoder, decoder = coders
    ids = encoder.encode(to_binary_array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert decoder.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_unigram_model_selects_highest_scoring_segmentation(model_path):
    model_bytes = Path(model_path).read_bytes() + UNIGRAM_MODEL_TYPE_BYTES
    library = SentencePieceProcessor(model_proto=model_bytes)
    words = [*generate_text(0, 200, "south").split(), "unigrams", "a🙂b"]
    for word, ids in zip(
        words, Encoder(model_bytes).encode(to_binary_array(words)).to_pylist()
    ):
        assert library.decode(ids) == word
        assert sum(library.get_score(ids)) == sum(
            library.get_score(library.encode(word))
        )


def test_decode_handles_special_and_invalid_token_ids(coders, library):
    id_lists = [[], [1, 264, 2], [0, 264], [35, 264], [264, 258], [1, 2]]
    assert coders[1].decode(pa.array(id_lists)) == [
        library.decode(ids) for ids in id_lists
    ]
    assert (
        coders[1].decode(pa.array([[None], [-1], [10**6]])) == [library.decode([0])] * 3
    )


@pytest.mark.parametrize("tables", ["tiny", "odd_corpus"])
def test_all_documents_round_trip(spark, request, monkeypatch, library, tables):
    monkeypatch.setattr(sentence_pieces, "INDEX_BYTES", 20_000)
    data_dir = request.getfixturevalue(tables)
    ids_by_doc = {
        doc["doc_id"]: library.encode(doc["text"] or "")
        for doc in read_documents(data_dir)
    }
    expected = [
        (doc_id, token_ids, len(token_ids), True)
        for doc_id, token_ids in ids_by_doc.items()
    ]
    assert collect_sorted(queries.sentence_piece_ids(spark, data_dir)) == expected


def test_encode_and_decode_overwrite_conflicting_columns_and_handle_null_arrays(
    spark, model_path
):
    docs = create_documents_df(spark, ["a"] * 2).selectExpr(
        "text", "cast(NULL AS array<int>) AS ids"
    )
    decoded_df = sentence_pieces.decode(
        docs.selectExpr("*", "1 AS decoded"), model_path
    )
    assert (
        sentence_pieces.encode(decoded_df, model_path).collect()
        == [("a", [264], "")] * 2
    )
