"""Fast batch encoding with a byte-level BPE vocabulary in the `tokenizers` JSON format.

Token ids match `Tokenizer.encode(text, add_special_tokens=False)`. Tokens never extend left of
a word's leading space, so BPE merges run only once per distinct word in a batch.
"""

import json
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken

from panelwise.llm.arrays import DistinctWords, get_binary_buffers

# Regex for byte-level pre-tokenization.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that the format stores unescaped; the others map to U+0100, U+0101 and so on.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Possible lead bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
# Safe as a word separator: any word containing it would have been split before the space.
_SEPARATOR = "x y"


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer with special tokens. The highest id in `merger` separates words."""

    merger: tiktoken.Encoding

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a plain byte-level BPE with ids in merge order. Raise `ValueError` for any other."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(
                f"{path} is not a plain byte-level BPE with ids in merge order"
            )
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        escaped_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        unicode_to_byte = dict(enumerate(escaped_bytes, start=0x100))
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        special_tokens[_SEPARATOR] = (
            max([*ranks.values(), *special_tokens.values()]) + 1
        )
        vocabulary = {"mergeable_ranks": ranks, "special_tokens": special_tokens}
        return cls(tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, **vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of UTF-8 texts into a flat array of token ids and per-text offsets."""
        data, offsets = get_binary_buffers(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start = np.zeros(len(data), bool)
        is_word_start[spaces] = np.isin(
            np.arange(256), [*WHITESPACE_LEAD_BYTES], invert=True
        )[data[spaces + 1]]
        batch = DistinctWords(data, offsets, is_word_start)
        joined = (
            _SEPARATOR.encode()
            .join([*batch.words.to_pylist(), b""])
            .decode(errors="replace")
        )
        ids = self.merger.encode_to_numpy(joined, allowed_special="all")
        is_separator = ids == self.merger.max_token_value
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return batch.expand(ids[~is_separator], lengths)


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if pre_tokenizer.get("type") != "ByteLevel" or "merges" not in model:
        return False
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    unsupported_features = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        model.get("end_of_word_suffix"),
        model.get("continuing_subword_prefix"),
        merge_ids != sorted(merge_ids),
        *(
            " " in t["content"] or t["lstrip"] or t["rstrip"]
            for t in spec["added_tokens"]
        ),
    ]
    return not any(unsupported_features)
