"""Linear-time token counting for greedy longest-match WordPiece (Song et al. 2021).

The vocabulary is stored as a trie. When a character cannot extend the match, a failure link points
to the node for the suffix left after popping the longest matching pieces. Each link stores only
the number of popped pieces, so counting never backtracks or materializes tokens.
"""

from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path
from typing import Self

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from panelwise.llm.frames import (
    add_batch_columns,
    cache_per_worker,
    repartition_small_input,
    text_bytes,
)

CONTINUATION = "##"
# A word is one punctuation mark (including any ASCII symbol) or a run of other non-whitespace.
WORD_PATTERN = r"[^\s\p{P}!-/:-@\[-`{-~]+|\S"
# Size of the per-worker LRU cache of counts for whitespace-delimited strings.
CACHED_STRINGS = 1 << 19

_FIRST, _LATER, _NOWHERE = 0, 1, -1


class WordPieceAutomaton:
    """A WordPiece trie with failure links. `##` pieces continue a word; all others start one."""

    def __init__(self, pieces: Iterable[str]):
        # The trie has two roots: one for word-initial pieces and one for continuation pieces.
        self._children: list[dict[str, int]] = [{}, {}]
        terminals = {
            self._insert(piece) for piece in pieces if piece.removeprefix(CONTINUATION)
        }
        self._links = [_NOWHERE] * len(self._children)
        self._pops = [0] * len(self._children)
        queue = deque([_FIRST, _LATER])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                link = (
                    (_LATER, 1)
                    if node in terminals
                    else self._follow_links(parent, character)
                )
                self._links[node], self._pops[node] = link
                queue.append(node)

    @classmethod
    def from_lines(cls, path: str) -> Self:
        """Read a vocabulary with one piece per line."""
        return cls(Path(path).read_text(encoding="utf-8").split("\n"))

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        return cls(sentencepiece_word_pieces(path))

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        children = self._children
        links = self._links
        pops = self._pops
        node, n_pieces = _FIRST, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                n_pieces += pops[node]
                if (node := links[node]) == _NOWHERE:
                    return 0
            node = child
        while node != _LATER:
            n_pieces += pops[node]
            if (node := links[node]) == _NOWHERE:
                return 0
        return n_pieces

    def _insert(self, piece: str) -> int:
        node = _LATER if piece.startswith(CONTINUATION) else _FIRST
        for character in piece.removeprefix(CONTINUATION):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _follow_links(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until `character` matches; return the next node and pop count."""
        n_popped = self._pops[node]
        while (node := self._links[node]) != _NOWHERE:
            if character in self._children[node]:
                return self._children[node][character], n_popped
            n_popped += self._pops[node]
        return _NOWHERE, 0


def sentencepiece_word_pieces(path: str) -> list[str]:
    """Convert non-special SentencePiece tokens to WordPiece. A leading space marks a word start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(f(i) for f in special_checks)
    ]
    converted = [
        piece[1:] if piece.startswith("▁") else CONTINUATION + piece for piece in pieces
    ]
    return [piece for piece in converted if piece and "▁" not in piece]


def count_tokens(
    docs_df: DataFrame, automaton: WordPieceAutomaton, text: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` columns, without a shuffle.

    Case and accents are preserved. A word that cannot be tokenized counts as one unknown token;
    there is no word length limit. Null and empty texts have zero counts. Rows are not deduplicated.
    Existing columns with these names are overwritten; all others are preserved.
    """

    def create_counter():
        count_pieces = automaton.count
        find_words = regex.compile(WORD_PATTERN).findall

        @lru_cache(CACHED_STRINGS)
        def count_segment(segment: bytes) -> tuple[int, int, int]:
            counts = list(
                map(count_pieces, find_words(segment.decode(errors="replace")))
            )
            n_unknown = counts.count(0)
            return len(counts), sum(counts) + n_unknown, n_unknown

        def count_text(raw: bytes) -> list[int]:
            return list(map(sum, zip((0, 0, 0), *map(count_segment, raw.split()))))

        def count_batch(texts: pa.Array):
            return zip(*map(count_text, texts.to_pylist()))

        return count_batch

    schema = "n_words long, n_tokens long, n_unknown long"
    get_counter = cache_per_worker(docs_df.sparkSession, create_counter)
    return add_batch_columns(
        repartition_small_input(docs_df), text_bytes(text), schema, get_counter
    )
