"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku et al. 2007).

Fingerprints within Hamming distance d match on at least one of any d + 1 disjoint blocks of bits.
Distinct fingerprints are therefore bucketed by block, and distances are verified per bucket.

Oversized buckets are split rather than truncated. Their members already match on the masked bits,
so the same argument applies to d + 1 blocks of the remaining bits. Bucket keys thus get longer as
the corpus grows or where near-duplicates cluster, and no match is lost.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.names import quoted
from panelwise.llm.arrays import run_offsets
from panelwise.llm.components import connected_components, find_local_roots
from panelwise.llm.frames import (
    add_batch_columns,
    map_small_groups,
    repartition_small_input,
    text_bytes,
)
from panelwise.operators.lookup import attach
from panelwise.sources.storage import checkpoint, materialise

BITS = 64
SEED = 42
# Each bucket is verified in a single task, at a cost quadratic in its size.
MAX_BUCKET = 1_024
# Shingle hashes are accumulated in batches of this size, regardless of text length.
SHINGLES_PER_BATCH = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: each bit is set if over half of its shingles' XXH64 hashes set it.

    The text is ASCII-lowercased and split into words on ASCII whitespace. A text with fewer than
    `shingle_words` words forms one shingle, and a text with no words has fingerprint 0. The result
    is signed to match Spark's long type.
    """
    words = text.lower().split()
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_weights = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, BITS)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), "little", signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Cluster near-duplicates, replacing the text column with `fingerprint` and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    minimum key in a row's connected component. Texts are read once and never shuffled, and
    fingerprints are deduplicated before any comparison.

    Null and blank texts have fingerprint 0, which is matched like any other. All rows are kept,
    including duplicates. Null keys are ignored, so a component with only null keys has a null id.
    Existing columns with the output names are replaced; all others are preserved.
    """

    def fingerprint_batch(texts: pa.Array):
        return [[fingerprint(raw, shingle_words) for raw in texts.to_pylist()]]

    fingerprinted = add_batch_columns(
        repartition_small_input(docs),
        text_bytes(text),
        "fingerprint long",
        lambda: fingerprint_batch,
    )
    df = materialise(fingerprinted.drop(text, "component_id"))
    nodes = materialise(
        df.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min(key).alias("first_key")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(nodes.select("node"), max_distance)
    )
    node_roots = materialise(
        nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    # Materialise both sides so that AQE can split skewed partitions in these joins.
    component_ids = materialise(
        node_roots.groupBy("root").agg(F.min("first_key").alias("component_id"))
    )
    component_lookup = node_roots.join(component_ids, "root").select(
        F.col("node").alias("fingerprint"), "component_id"
    )
    return df.join(component_lookup, "fingerprint").select(
        *map(quoted, df.columns), "component_id"
    )


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET
) -> DataFrame:
    """Return edges `(low, high)` connecting near-duplicates among distinct fingerprints in `node`.

    Each bucket emits a spanning forest rather than all pairs within `max_distance`, which gives
    the same connected components.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            "max_distance must be at least 0, and 2 ** max_distance fit in a bucket"
        )
    bucket_keys = ["mask", "bits"]
    pending = nodes.withColumn("mask", F.lit(0).cast("long"))
    masks = [0]
    bucketed_dfs = []
    while masks:
        members = _split_buckets(pending, masks, max_distance + 1)
        oversized = checkpoint(
            members.groupBy(bucket_keys)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        # Safe to collect: splitting 64 bits gives only a few thousand masks, whatever the row count.
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            with_counts = attach(members, oversized, bucket_keys)
            pending = checkpoint(
                with_counts.filter("count IS NOT NULL").select("node", "mask")
            )
            members = with_counts.filter("count IS NULL").drop("count")
        bucketed_dfs.append(members)
    verify = partial(_verify_buckets, max_distance=max_distance)
    members = reduce(lambda acc, df: acc.unionByName(df), bucketed_dfs)
    return map_small_groups(members, bucket_keys, verify, "low long, high long")


def block_masks(parent_mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits into `n_blocks` near-equal blocks and extend `parent_mask` by each."""
    unset_bits = np.array([bit for bit in range(BITS) if not parent_mask >> bit & 1])
    return [
        parent_mask | int((np.int64(1) << block).sum())
        for block in np.array_split(unset_bits, n_blocks)
    ]


def _split_buckets(members: DataFrame, masks: list[int], n_blocks: int) -> DataFrame:
    child_masks = F.lit(
        np.array([block_masks(mask, n_blocks) for mask in masks], np.int64).ravel()
    )
    mask_position = F.array_position(
        F.lit(np.array(masks, np.int64)), F.col("mask")
    ).cast("int")
    row_masks = F.slice(child_masks, (mask_position - 1) * n_blocks + 1, n_blocks)
    exploded = members.select("node", F.explode(row_masks).alias("mask"))
    return exploded.withColumn("bits", F.col("node").bitwiseAND(F.col("mask")))


def _verify_buckets(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check pairwise Hamming distances in each bucket and yield a spanning forest of the matches.

    Each fingerprint is compared with the one 1, 2, ... rows later, vectorised across all buckets.
    """
    fingerprints = batch["node"].to_numpy()
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    unsigned = fingerprints.view(np.uint64)
    offsets = run_offsets(batch["mask"].to_numpy(), batch["bits"].to_numpy())
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    rows = np.arange(len(batch))
    shift = 1
    sources = [node_ids[:0]]
    targets = [node_ids[:0]]
    while len(rows := rows[rows + shift < bucket_ends[rows]]):
        matches = rows[
            np.bitwise_count(unsigned[rows] ^ unsigned[rows + shift]) <= max_distance
        ]
        sources.append(node_ids[matches])
        targets.append(node_ids[matches + shift])
        shift += 1
    roots = distinct[
        find_local_roots(
            len(distinct), np.concatenate(sources), np.concatenate(targets)
        )
    ]
    is_non_root = roots != distinct
    yield pa.record_batch({"low": roots[is_non_root], "high": distinct[is_non_root]})
