"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Exact duplicates share a fingerprint and are compared only once. Distinct fingerprints are bucketed
so that every close pair shares a bucket, each bucket is compared using bit slicing, and the resulting edges
are merged into connected components. No match is missed, and each task emits fewer edges than it has fingerprints.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterhouse.functions.expressions import named_columns
from meterhouse.llm.batches import (
    Batches,
    as_bytes,
    split_batches,
    run_bounds,
    rebatch_by_group,
)
from meterhouse.llm.bit_slices import (
    BITS,
    cluster_by_hamming_distance,
    pack_bits,
    unpack_bits,
)
from meterhouse.llm.cluster import map_batches
from meterhouse.llm.components import connected_components
from meterhouse.llm.corpus import deduplicate_by_id, texts, exclude_documents
from meterhouse.operators.skew import find_skewed_keys, look_up
from meterhouse.scratch import Stager, stage, workspace

SEED = 42

# Buckets with more distinct fingerprints than this are split further.
BUCKET_SIZE = 8192

_CHUNK_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 50_000


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit ``fingerprint`` and ``component_id``, the smallest id in its group.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and grouping is transitive.
    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, so a tie gives 0.
    Shingles are word n-grams with A-Z lowercased; a text shorter than ``shingle_words`` is one shingle. Null and
    blank texts get fingerprint 0 and match like any other. Rows with a null id are dropped,
    and for duplicate ids the greatest text is used. Empty input produces empty output.
    Texts are never truncated, and other columns are ignored.
    """
    return _group_near_duplicates(deduplicate_by_id(docs), shingle_words, max_distance)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        _group_near_duplicates(docs, shingle_words, max_distance).filter(
            "doc_id <> component_id"
        ),
    )


def group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of unique ``doc_id`` values and their ``fingerprint``."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    with workspace(fingerprints.sparkSession) as stager:
        distinct_fingerprints = stager(
            fingerprints.groupBy("fingerprint").agg(
                *named_columns(node="min(doc_id)", docs="count(*)")
            )
        )
        buckets = _assign_buckets(
            distinct_fingerprints.select("fingerprint", "node"), max_distance, stager
        )
        sorted_buckets = buckets.repartition("bucket").sortWithinPartitions(
            "bucket", "node"
        )
        edges = map_batches(
            sorted_buckets,
            _link_similar_fingerprints,
            "one long, other long",
            max_distance=max_distance,
        )
        duplicate_groups = stage(
            distinct_fingerprints.join(
                connected_components(edges, stager), "node", "left"
            )
            .filter("docs > 1 OR component_id IS NOT NULL")
            .selectExpr(
                "fingerprint", "docs", "coalesce(component_id, node) AS component_id"
            )
        )
    grouped = look_up(
        fingerprints,
        duplicate_groups,
        "fingerprint",
        "left",
        uses="docs",
        spread_by="doc_id",
    )
    return grouped.selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprints = map_batches(
        texts(docs),
        _compute_fingerprints,
        "doc_id long, fingerprint long",
        width=shingle_words,
    )
    return group_fingerprints(stage(fingerprints), max_distance)


def _compute_fingerprints(batches: Batches, width: int) -> Batches:
    for chunk in split_batches(batches, _CHUNK_BYTES):
        bits = np.stack(
            [
                _compute_simhash_bits(text.lower().split(), width)
                for text in as_bytes(chunk["text"])
            ]
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "fingerprint": pack_bits(bits).view(np.int64)}
        )


def _compute_simhash_bits(words: list[bytes], width: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(*(islice(words, shift, None) for shift in range(min(width, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, keep: Stager
) -> DataFrame:
    """Assign distinct fingerprints to buckets of bounded size so that every close pair shares a bucket.

    By the pigeonhole principle, two close fingerprints split into ``max_distance + 1`` blocks match on at least
    one block, so each goes to one bucket per block. Oversized buckets are split recursively on their unmasked
    bits. This terminates because a bucket with few unmasked bits has few distinct members.
    """
    pending, masks, completed = fingerprints.selectExpr("*", "0L AS mask"), {0}, []
    while True:
        refined_masks = {mask: _refine_mask(mask, max_distance + 1) for mask in masks}
        mask_map = F.create_map(
            *(
                F.lit(item)
                for mask, children in refined_masks.items()
                for item in (mask, children)
            )
        )
        bucketed = pending.select(
            "fingerprint", "node", F.explode(mask_map[F.col("mask")]).alias("mask")
        )
        bucketed = bucketed.selectExpr(
            "*", "xxhash64(bigint(mask), fingerprint & mask) AS bucket"
        )
        masks = {mask for children in refined_masks.values() for mask in children}
        is_splittable = any(len(_get_unset_bits(mask)) > max_distance for mask in masks)
        skewed_buckets = (
            find_skewed_keys(bucketed, "bucket", limit=BUCKET_SIZE)
            if is_splittable
            else None
        )
        if skewed_buckets is None:
            return reduce(DataFrame.unionByName, completed, bucketed).drop("mask")
        completed.append(bucketed.join(skewed_buckets, "bucket", "left_anti"))
        pending = keep(
            bucketed.join(skewed_buckets, "bucket", "left_semi")
            .drop("bucket")
            .distinct()
        )


def _get_unset_bits(mask: int) -> list[int]:
    """Return the value of each bit not set in ``mask``, as a signed 64-bit integer."""
    return [
        bit
        for bit in (*(1 << position for position in range(BITS - 1)), -(1 << BITS - 1))
        if not mask & bit
    ]


def _refine_mask(mask: int, parts: int) -> list[int]:
    return sorted(
        {mask + sum(_get_unset_bits(mask)[part::parts]) for part in range(parts)}
    )


def _link_similar_fingerprints(batches: Batches, max_distance: int) -> Batches:
    for batch in rebatch_by_group(batches, "bucket"):
        _, bucket_ends = run_bounds(batch["bucket"].to_numpy())
        nodes = batch["node"].to_numpy()
        roots = nodes[
            cluster_by_hamming_distance(
                batch["fingerprint"].to_numpy().view(np.uint64),
                bucket_ends,
                max_distance,
            )
        ]
        yield pa.record_batch(
            {"one": nodes[nodes != roots], "other": roots[nodes != roots]}
        )
