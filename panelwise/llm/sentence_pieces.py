"""SentencePiece encoding and decoding, with suffix-array matching in the encoder.

The distinct words of a batch are concatenated and indexed by a suffix array. A binary search
finds each piece's range of occurrences, which become the edges of a lattice. The edges are
sorted by position and relaxed from left to right, with shared word prefixes processed only once:

- a unigram model keeps the edge that ends the best-scoring path (Viterbi);
- a BPE model keeps the edge whose piece is compatible with the previous one, meaning that merging
  their characters reproduces the pair. Exactly one edge qualifies, and a path of compatible pairs
  is the BPE encoding (Berglund and van der Merwe 2023).

The ids match those of the `sentencepiece` library, which is only used here to load the model and
normalise text. Models with user-defined symbols are not supported.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.arrays import (
    DistinctWords,
    bounded_slices,
    get_binary_buffers,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from panelwise.llm.frames import (
    add_batch_columns,
    cache_per_worker,
    repartition_small_input,
    text_bytes,
)
from panelwise.llm.suffix_array import suffix_array

SPACE = "▁"
# Maximum bytes of words per suffix array. A longer word is indexed on its own.
INDEX_BYTES = 1 << 20
# Size of the per-worker LRU cache of BPE pair compatibility checks.
CACHED_PAIRS = 1 << 18
# A unigram model scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

Edges = Iterable[tuple[int, int, int]]


def encode(
    docs: DataFrame, model_path: str, text: str = "text", verify: bool = False
) -> DataFrame:
    """Add an `ids` column with the token ids of each full text, without a shuffle.

    If `verify` is set, also add `round_trip`: whether the ids decode back to the original text.

    Null and empty texts produce no ids. Out-of-vocabulary characters fall back to UTF-8 bytes if
    the model has byte pieces, and to the unknown id otherwise. Duplicate rows are kept. Existing
    columns with the output names are replaced; all others are preserved.
    """
    model = Path(model_path).read_bytes()

    def make_batch_encoder():
        encoder, decoder = Encoder(model), Decoder(model)

        def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
            yield (ids := encoder.encode(texts))
            if verify:
                yield pc.equal(pa.array(decoder.decode(ids), pa.binary()), texts)

        return encode_batch

    output_schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    encoder_factory = cache_per_worker(docs.sparkSession, make_batch_encoder)
    return add_batch_columns(
        repartition_small_input(docs), text_bytes(text), output_schema, encoder_factory
    )


def decode(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add a `decoded` column with the text for each list of token ids, without a shuffle.

    Null and empty lists decode to an empty string. Control ids are skipped, null and out-of-range
    ids are treated as unknown, and invalid UTF-8 is replaced with U+FFFD. An existing `decoded`
    column is replaced; all others are preserved.
    """
    model = Path(model_path).read_bytes()

    def make_batch_decoder():
        decoder = Decoder(model)
        return lambda id_lists: [decoder.decode(id_lists)]

    decoder_factory = cache_per_worker(df.sparkSession, make_batch_decoder)
    return add_batch_columns(
        df, F.coalesce(ids, F.array()), "decoded string", decoder_factory
    )


class PieceIndex:
    """Finds all occurrences of a vocabulary's pieces in a text. `pieces` maps each to its id."""

    def __init__(self, pieces: dict[str, int], unknown_id: int):
        alphabet = sorted(set("".join(pieces)))
        # Characters are numbered from 1; those that occur in no piece map to 0.
        self._symbols = np.zeros(0x110000, np.int32)
        self._symbols[code_points("".join(alphabet))] = np.arange(1, len(alphabet) + 1)
        self._spelling = self._symbols[code_points("".join(pieces))]
        self._lengths = np.array([len(piece) for piece in pieces])
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._ids = np.array(list(pieces.values()))
        self._unknown = unknown_id

    def edges(
        self, chars: np.ndarray, separators: np.ndarray, nodes: np.ndarray
    ) -> Edges:
        """Return lattice edges `(start, end, id)` between `nodes`, sorted by end, longest first.

        A character with no single-character piece gets an edge with the unknown id.
        """
        symbols = self._symbols[chars]
        symbols[separators] = 0
        suffixes = suffix_array(symbols)
        first_slots, counts = self._occurrences(symbols, suffixes)
        starts = suffixes[concat_ranges(first_slots, counts)]
        lengths = np.repeat(self._lengths, counts)
        ids = np.repeat(self._ids, counts)
        is_piece = np.zeros(len(symbols), bool)
        is_piece[starts[lengths == 1]] = True

        def pack_sort_keys(ends: np.ndarray, sizes, piece_ids) -> np.ndarray:
            return (ends << 32 | (0x3FF - sizes) << 22 | piece_ids)[is_node[ends]]

        is_node = nodes == np.arange(len(nodes))
        unknown_keys = pack_sort_keys(np.flatnonzero(~is_piece) + 1, 1, self._unknown)
        keys = np.sort(
            np.append(pack_sort_keys(starts + lengths, lengths, ids), unknown_keys)
        )
        ends = keys >> 32
        lengths = 0x3FF - (keys >> 22 & 0x3FF)
        ids = keys & 0x3FFFFF
        return zip(*map(memoryview, (nodes[ends - lengths], ends, ids)))

    def _occurrences(self, symbols: np.ndarray, suffixes: np.ndarray):
        """Return each piece's suffix array range (start, count), narrowed one character at a time."""
        low = np.zeros_like(self._lengths)
        high = np.full_like(self._lengths, len(suffixes))

        def find_lower_bound(
            targets: np.ndarray, pieces: np.ndarray, depth: int
        ) -> np.ndarray:
            start, end = low[pieces], high[pieces]
            while len(active := np.flatnonzero(start < end)):
                middle = (start[active] + end[active]) // 2
                is_less = symbols[suffixes[middle] + depth] < targets[active]
                start[active[is_less]] = middle[is_less] + 1
                end[active[~is_less]] = middle[~is_less]
            return start

        for depth in range(self._lengths.max()):
            pieces = np.flatnonzero((self._lengths > depth) & (low < high))
            targets = self._spelling[self._starts[pieces] + depth]
            low[pieces] = find_lower_bound(targets, pieces, depth)
            high[pieces] = find_lower_bound(targets + 1, pieces, depth)
        return low, high - low


class Encoder:
    """Encodes batches of texts within one task."""

    def __init__(self, model_proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        self._normalise = model.normalize
        self._unknown = model.unk_id()
        self._pieces = model.id_to_piece(list(range(len(model))))
        self._index = PieceIndex(
            {self._pieces[i]: i for i in normal_ids}, self._unknown
        )
        self._lengths = [len(piece) for piece in self._pieces]
        self._scores = model.get_score(list(range(len(model))))
        self._scores_by_text = {self._pieces[i]: self._scores[i] for i in normal_ids}
        self._lengths[self._unknown] = 1
        self._scores[self._unknown] = (
            min(self._scores[i] for i in normal_ids) - UNKNOWN_PENALTY
        )
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._has_bytes = model.is_byte(int(self._byte_ids[0]))
        self._splits_words = not any(
            SPACE in piece.lstrip(SPACE) for piece in self._scores_by_text
        )
        self._relax = (
            self._relax_by_score if _is_unigram(model) else self._relax_by_merges
        )
        self._survives: Callable[[int, int], bool] = lru_cache(CACHED_PAIRS)(
            self._survives_merging
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids."""
        normalised = pa.array(
            [self._normalise(text.as_py()) for text in texts], pa.large_binary()
        )
        data, offsets = get_binary_buffers(normalised)
        is_word_start = (
            _mark_space_run_starts(data)
            if self._splits_words
            else np.zeros(len(data), bool)
        )
        batch = DistinctWords(data, offsets, is_word_start)
        ids = [np.zeros(0, np.int32)]
        lengths = [np.zeros(0, np.int64)]
        order = pc.sort_indices(batch.words).to_numpy()
        words = batch.words.take(order)
        for chunk in bounded_slices(get_binary_buffers(words)[1], INDEX_BYTES):
            chunk_ids, chunk_lengths = self._encode_words(
                words[chunk].cast(pa.string())
            )
            ids.append(chunk_ids)
            lengths.append(chunk_lengths)
        encoded = to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )
        encoded = encoded.take(np.argsort(order))
        lengths = encoded.value_lengths().to_numpy()
        return to_list_array(*batch.expand(encoded.flatten().to_numpy(), lengths))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of `words` and the token count of each word."""
        words = words.to_pylist()
        chars = code_points(" ".join([*words, ""]))
        separators = np.cumsum(np.fromiter(map(len, words), np.int64) + 1) - 1
        nodes = _first_equal_prefixes(chars, separators)
        last_piece = self._relax(
            self._index.edges(chars, separators, nodes), len(chars)
        )
        path = []
        position = len(chars)
        lengths = self._lengths
        nodes_view = memoryview(nodes)
        while position:
            path.append(piece := last_piece[nodes_view[position]])
            position -= lengths[piece]
        ids = np.array(path[::-1], np.int32)
        starts = lengths_to_offsets(np.array(lengths)[ids])[:-1]

        # Each edge emits one id, except separators (none) and byte fallback (one per byte).
        token_counts = np.ones(len(ids), np.int64)
        word_ends = np.searchsorted(starts, separators)
        token_counts[word_ends] = 0
        is_unknown = (ids == self._unknown) & (token_counts > 0)
        if self._has_bytes:
            unknown_bytes = [
                chr(char).encode() for char in chars[starts[is_unknown]].tolist()
            ]
            token_counts[is_unknown] = [len(char_bytes) for char_bytes in unknown_bytes]
            ids = np.repeat(ids, token_counts)
            ids[ids == self._unknown] = self._byte_ids[
                np.frombuffer(b"".join(unknown_bytes), np.uint8)
            ]
        else:
            token_counts[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            ids = np.repeat(ids, token_counts)
        return ids, np.diff(np.cumsum(token_counts)[word_ends], prepend=0)

    def _relax_by_score(self, edges: Edges, size: int) -> list[int]:
        """Return the last piece of the best-scoring (Viterbi) path to each node."""
        last_piece = [self._unknown] * (size + 1)
        best_score = [0.0] + [-np.inf] * size
        for start, end, piece in edges:
            if (score := best_score[start] + self._scores[piece]) > best_score[end]:
                last_piece[end], best_score[end] = piece, score
        return last_piece

    def _relax_by_merges(self, edges: Edges, size: int) -> list[int]:
        """Return the last piece of the BPE encoding of each node's prefix."""
        last_piece = [self._unknown] + [None] * size
        is_compatible = self._survives
        for start, end, piece in edges:
            if last_piece[end] is None and is_compatible(last_piece[start], piece):
                last_piece[end] = piece
        return last_piece

    def _survives_merging(self, left: int, right: int) -> bool:
        """Check whether merging two pieces' characters, best score first, reproduces the pair."""
        pair = [
            self._pieces[piece] for piece in (left, right) if piece != self._unknown
        ]
        parts = list("".join(pair))
        get_score = self._scores_by_text.get
        no_merge_score = -np.inf
        while len(parts) > 1:
            scores = [
                *map(get_score, map(add, parts, parts[1:]), repeat(no_merge_score))
            ]
            if (best_score := max(scores)) == no_merge_score:
                break
            merge_index = scores.index(best_score)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts == pair


class Decoder:
    """Decodes batches of id lists within one task."""

    def __init__(self, model_proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        pieces = model.id_to_piece(list(range(len(model))))

        def decode_piece(i: int) -> bytes:
            if model.is_byte(i):
                return bytes([int(pieces[i][1:-1], 16)])
            if model.is_control(i) or model.is_unknown(i):
                return model.decode([i]).encode()
            return pieces[i].replace(SPACE, " ").encode()

        self._unknown = model.unk_id()
        self._surfaces = pa.array(
            map(decode_piece, range(len(model))), pa.large_binary()
        )
        # If the model adds a dummy prefix space, strip it from the first piece of each text.
        adds_dummy_prefix = model.normalize("a").startswith(SPACE)
        self._dropped = [
            int(adds_dummy_prefix and piece.startswith(SPACE)) for piece in pieces
        ]

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to a string."""
        texts = []
        for chunk in bounded_slices(id_lists.offsets.to_numpy(), 1 << 20):
            ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
            data, offsets = get_binary_buffers(self._surfaces.take(ids))
            bounds = offsets[
                lengths_to_offsets(id_lists[chunk].value_lengths().to_numpy())
            ]
            first_nonempty = np.searchsorted(offsets, bounds, "right") - 1
            for start, end, first in zip(
                bounds.tolist(), bounds[1:].tolist(), first_nonempty
            ):
                prefix_length = self._dropped[ids[first]] if start < end else 0
                texts.append(
                    data[start + prefix_length : end].tobytes().decode(errors="replace")
                )
        return texts


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _first_equal_prefixes(chars: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """Map each position in the sorted words to the first position with the same word prefix."""
    sizes = np.diff(separators, prepend=-1)
    positions = np.arange(len(chars))
    symbols = chars.astype(np.int64)
    symbols[separators] = -1 - separators
    previous_sizes = np.repeat(np.append(0, sizes[:-1]), sizes)
    last_mismatch = np.maximum.accumulate(
        positions * (symbols != symbols[positions - previous_sizes])
    )
    is_shared = last_mismatch < np.repeat(separators + 1 - sizes, sizes)
    nodes = np.append(0, positions + 1 - previous_sizes * is_shared)
    nodes[separators + 1] = 0
    while not np.array_equal(ancestors := nodes[nodes], nodes):
        nodes = ancestors
    return nodes


def _mark_space_run_starts(data: np.ndarray) -> np.ndarray:
    """Mark where each run of `SPACE` begins in UTF-8 bytes."""
    byte0, byte1, byte2 = SPACE.encode()
    is_space = np.zeros(len(data), bool)
    is_space[:-2] = (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
    is_space[3:] &= ~is_space[:-3]
    return is_space


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the library does not expose the type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
