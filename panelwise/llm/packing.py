"""Pack tokenized documents into training sequences by minimum bin slack (Gupta and Ho 1999).

A document is initially split only if it is longer than a sequence. Chunks of equal length are
interchangeable, so the plan needs only the chunk count per length, and its size depends only on
the capacity. Each chunk's position is then derived from its rank among chunks of the same length.

Some lengths pack poorly under any plan, such as many copies of a 600-token text. The sequences with
the most padding can then be *compacted*: concatenated and split again at sequence boundaries.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from panelwise.llm.byte_bpe import ByteBpe
from panelwise.llm.frames import (
    arrow_schema,
    expand,
    repartition_small_input,
    text_bytes,
)
from panelwise.llm.twins import salt_duplicates
from panelwise.operators.lookup import broadcast_if_small
from panelwise.sources.storage import materialise
from panelwise.sources.tables import create_local_df

# Equal-length chunks are ranked in groups of about this size, so common lengths do not cause skew.
PIECES_PER_GROUP = 4_096
# Typical trade-off: accept 1% padding in exchange for splitting fewer documents.
MAX_PADDING = 0.01

# Packing patterns (multisets of chunk lengths), each with the number of sequences that use it.
Plan = list[tuple[Counter, int]]

_PIECE = "start long, length long, doc_tokens long, ids binary"
_SEATS = (
    "length long, first_rank long, end_rank long, copies long, origin long, stride long"
)


def chunk_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = 1_024,
    end_id: int = 0,
    text: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into chunks of at most `capacity` tokens.

    Returns one row per chunk with the document's other columns plus `start` (token offset),
    `length`, `doc_tokens`, `ids` (little-endian 32-bit integers) and their checksum `ids_crc32`.
    Existing columns with these names are overwritten. A null or empty text produces one chunk
    containing only `end_id`.
    """
    merger_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer.merger)
    field_names = arrow_schema(_PIECE).names

    def chunk_batch(texts: pa.Array):
        ids, offsets = ByteBpe(merger_broadcast.value).encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        n_chunks = -(-sizes // capacity)
        starts = capacity * concat_ranges(np.zeros_like(sizes), n_chunks)
        doc_tokens = np.repeat(sizes, n_chunks)
        lengths = np.minimum(doc_tokens - starts, capacity)
        token_bytes = to_binary_array(
            ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
        )
        chunks = pa.StructArray.from_arrays(
            [starts, lengths, doc_tokens, token_bytes], field_names
        )
        return [to_list_array(chunks, lengths_to_offsets(n_chunks))]

    chunks_df = expand(
        repartition_small_input(docs), text_bytes(text), _PIECE, lambda: chunk_batch
    )
    return chunks_df.drop(text).withColumn("ids_crc32", F.crc32("ids"))


def pack(
    chunks_df: DataFrame,
    capacity: int = 1_024,
    key: Sequence[str] = ("doc_id", "start"),
    max_padding: float | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, contiguous from 0, in one shuffle.

    Every `length` must be between 1 and `capacity`. The key columns break ties between chunks of
    equal length; they may be null or duplicated, and every row still gets a unique position.
    Existing columns with the output names are overwritten and all others are preserved.

    With `max_padding`, total padding stays below that fraction of the tokens plus one sequence.
    If the plan exceeds this, some chunks are split, so they must come from `chunk_documents`.

    If `keep_ids` is false, only placements are returned, and token IDs are not stored or shuffled.
    If chunks then need splitting, the input is recomputed to get the IDs for the affected lengths.
    """

    def materialise_chunks(source_df: DataFrame) -> DataFrame:
        length = F.col("length").cast("long")
        key_hash = F.xxhash64(*key).alias("lot")
        return materialise(
            source_df.select(F.struct("*").alias("piece"), length, key_hash)
        )

    chunks_df = chunks_df.drop("sequence_id", "offset")
    drop_cols = [] if keep_ids else ["ids"]
    df = materialise_chunks(chunks_df.drop(*drop_cols))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    padded, compacted = list(plan_sequences(counts, capacity)), []
    if max_padding is not None:
        padded, compacted = split_by_padding_budget(padded, capacity, max_padding)
    if compacted and not keep_ids:
        may_split = F.col("length").isin(
            {length for pattern, _ in compacted for length in pattern}
        )
        df = materialise_chunks(
            chunks_df.withColumn("ids", F.when(may_split, F.col("ids")))
        )

    plan_df = _create_plan_df(
        df, list(_plan_placements(padded, compacted, capacity)), _SEATS
    )
    placed_df = _place(_rank_by_length(df, counts), plan_df)
    if compacted:
        placed_df = _split_at_sequence_boundaries(placed_df, capacity)
    placement_exprs = (
        f"position DIV {capacity} AS sequence_id",
        f"position % {capacity} AS offset",
    )
    return placed_df.selectExpr("piece.*", *placement_exprs).drop(*drop_cols)


def assemble_sequences(
    packed_df: DataFrame, capacity: int = 1_024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its chunk `lengths` (for attention masks) and padded `ids`."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "members"
    )
    ids = F.aggregate("members.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    sequences_df = packed_df.groupBy("sequence_id").agg(chunks)
    lengths = F.col("members.length").alias("lengths")
    return sequences_df.select("sequence_id", lengths, padded_ids.alias("ids"))


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths), each with the number of sequences that use it.

    Each sequence starts with the longest remaining chunk, so hard-to-fit chunks do not accumulate
    at the end, and is then filled as tightly as the remaining chunks allow.
    """
    remaining = Counter(dict(sorted(counts.items(), reverse=True)))
    while remaining:
        longest = Counter([next(iter(remaining))])
        pattern = longest + solve_subset_sum(
            remaining - longest, capacity - next(iter(longest))
        )
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        remaining -= {length: copies * repeats for length, copies in pattern.items()}
        yield pattern, repeats


def solve_subset_sum(counts: Mapping[int, int], target: int) -> Counter:
    """Select available lengths with the largest sum not above `target`, preferring longer ones.

    `sums` is a bitset: bit s is set if a subset of the lengths seen so far sums to s.
    """
    sums, history, mask = 1, [], (2 << target) - 1
    for length in sorted((size for size in counts if size <= target), reverse=True):
        if sums >> target:
            break
        history.append((length, sums))
        for _ in range(min(counts[length], target // length)):
            sums |= sums << length & mask
    total, selected = sums.bit_length() - 1, Counter()
    for length, sums_before in reversed(history):
        while not sums_before >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def split_by_padding_budget(
    plan: Plan, capacity: int, max_padding: float
) -> tuple[Plan, Plan]:
    """Split a plan into the fullest sequences that fit the padding budget and the rest to compact.

    Nothing is compacted unless doing so saves at least one sequence.
    """
    plan = sorted(plan, key=lambda entry: -sum(entry[0].elements()))
    slacks = [
        (capacity - sum(pattern.elements())) * repeats for pattern, repeats in plan
    ]
    n_tokens = capacity * sum(repeats for _, repeats in plan) - sum(slacks)
    n_padded = bisect_right(list(accumulate(slacks)), max_padding * n_tokens)
    if sum(slacks[n_padded:]) < capacity:
        return plan, []
    return plan[:n_padded], plan[n_padded:]


def _plan_placements(
    padded: Plan, compacted: Plan, capacity: int
) -> Iterator[dict[str, int]]:
    """Yield the chunk rank range and placement for each length in each pattern.

    In the concatenated sequences, the first chunk is at `origin` and the pattern repeats every
    `stride` tokens.
    """
    assigned, pattern_start = Counter(), 0
    for i, (pattern, repeats) in enumerate(padded + compacted):
        origin = pattern_start
        stride = capacity if i < len(padded) else sum(pattern.elements())
        for length, copies in pattern.items():
            ranks = {
                "first_rank": assigned[length],
                "end_rank": assigned[length] + copies * repeats,
            }
            yield dict(
                length=length, copies=copies, origin=origin, stride=stride, **ranks
            )
            assigned[length] += copies * repeats
            origin += copies * length
        pattern_start += repeats * stride


def _place(ranked_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return each chunk (`piece`) with its `length` and `position` in the concatenated sequences."""
    joined_df = ranked_df.join(plan_df, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    position = (
        "origin + (turn DIV copies) * stride + (turn % copies) * length AS position"
    )
    indexed_df = joined_df.withColumn("turn", F.col("rank") - F.col("first_rank"))
    return indexed_df.selectExpr("piece", "length", position)


def _split_at_sequence_boundaries(placed_df: DataFrame, capacity: int) -> DataFrame:
    """Split each chunk that crosses a sequence boundary in two."""
    chunk, length, position, skip, size = map(
        F.col, "piece length position skip size".split()
    )
    head_length = F.least(length, capacity - position % capacity)
    spans = (F.lit(0).cast("long"), head_length), (head_length, length - head_length)
    parts = F.array(
        *(F.struct(start.alias("skip"), n.alias("size")) for start, n in spans)
    )
    ids = F.substring(chunk["ids"], (4 * skip + 1).cast("int"), (4 * size).cast("int"))
    split_chunk = (
        chunk.withField("start", chunk["start"] + skip)
        .withField("length", size)
        .withField("ids", ids)
        .withField("ids_crc32", F.crc32(ids))
    )
    exploded_df = placed_df.select("*", F.inline(parts)).filter(size > 0)
    output_chunk = F.when(size == length, chunk).otherwise(split_chunk)
    return exploded_df.select(
        output_chunk.alias("piece"), (position + skip).alias("position")
    )


def _create_plan_df(
    df: DataFrame, rows: list[dict[str, int]], schema: str
) -> DataFrame:
    plan_df = create_local_df(df.sparkSession, rows, schema)
    return broadcast_if_small(plan_df, len(rows), len(plan_df.columns))


def _rank_by_length(df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a 0-based `rank` per length: the in-group row number plus the size of earlier groups."""
    sizes = [
        dict(length=length, n_groups=-(-n // PIECES_PER_GROUP))
        for length, n in counts.items()
    ]
    df = salt_duplicates(df, F.lit(1), PIECES_PER_GROUP)
    df = df.join(_create_plan_df(df, sizes, "length long, n_groups long"), "length")
    df = df.withColumn("group", F.pmod("lot", "n_groups"))
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col(
        "count"
    )
    offsets_df = df.groupBy("length", "group").count().withColumn("earlier", offset)
    row_index = (
        F.row_number().over(Window.partitionBy("length", "group").orderBy("lot")) - 1
    )
    return df.join(offsets_df, ["length", "group"]).withColumn(
        "rank", F.col("earlier") + row_index
    )
