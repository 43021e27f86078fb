"""Cluster near-duplicate documents using banded DartMinHash LSH over bags of word shingles.

Documents with identical bags are deduplicated before any comparison. Signatures only generate candidates: every edge is
verified against the texts using Jaccard similarity weighted by shingle count. Tasks process candidates in blocks of
bounded size and emit a spanning forest rather than all matching pairs.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    sequence,
    when,
)

from casemill.llm.batches import map_texts, matrix_to_list_array
from casemill.llm.darts import dart_minhash, expand_hashes
from casemill.llm.documents import document_key, key_documents, numbered, stored
from casemill.llm.grouping import (
    TILE_KEYS,
    components_of,
    merge_components,
    open_tiles,
    shared_buckets,
    spread,
    with_component,
)
from casemill.llm.words import Words, mix64
from casemill.operators.skew import lookup_join_with_counts, lookup_join

# A document's load is its shingle count plus this fixed overhead, which caps a block at about 500 documents.
_DOCUMENT_LOAD = 1_000
_BLOCK_LOAD = 500_000

# The text index and the shingle hash are packed into a single sortable integer.
_SHINGLE_BITS = 48
_MATRIX_CELLS = 1 << 22
_ROUNDING = 1e-9


@dataclass(frozen=True)
class DocumentSimilarityConfig:
    """Near-duplicate settings: documents match if their `shingle_words`-word shingles have similarity >= `threshold`.

    A pair is a candidate if all `rows` signature values agree in any of the `bands`. The defaults miss one in 20,000
    pairs at the threshold, and one in two million at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows: int = 5


def find_near_duplicates(
    docs: DataFrame, config: DocumentSimilarityConfig = DocumentSimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (connected component), `class_size` (in rows) and `keep` for each input row.

    The smallest id in a class is its `class_id` and marks the document to keep; null ids sort first. Words are
    case-insensitive runs of letters and digits. A text with too few words is a single shingle, and one with no words
    matches only identical texts, with null treated as empty. Rows with the same id and text get the same result. Texts
    are never truncated, extra columns are ignored, and empty input returns no rows.
    """
    return _assign_classes(docs, config).selectExpr(
        "doc.doc_id", "first.doc_id AS class_id", "class_size", "doc = first AS keep"
    )


def drop_near_duplicates(
    docs: DataFrame, config: DocumentSimilarityConfig = DocumentSimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping one unchanged row per class from `find_near_duplicates`."""
    duplicate_keys = stored(
        _assign_classes(docs, config).where("doc != first").select("doc").distinct()
    )
    return (
        key_documents(docs)
        .dropDuplicates(["doc"])
        .join(duplicate_keys, "doc", "left_anti")
        .select("row.*")
    )


def count_shingles(
    texts: Sequence[str], shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each distinct shingle, sorted by text. Supports up to 65,536 texts."""
    words = Words.of(texts)
    positions, hashes = words.grams(range(shingle_words))
    short_idx = np.flatnonzero(words.counts < shingle_words)
    payloads = [
        words.hashes[words.bounds[i] : words.bounds[i + 1]].tobytes()
        or texts[i].encode()
        for i in short_idx
    ]
    short_hashes = np.frombuffer(
        b"".join(hashlib.sha1(payload).digest()[:8] for payload in payloads), np.uint64
    )

    text_idx = np.append(words.text_of[positions], short_idx).view(np.uint64)
    hashes = np.append(hashes, short_hashes)
    keys, counts = np.unique(
        text_idx << _SHINGLE_BITS | hashes >> (64 - _SHINGLE_BITS), return_counts=True
    )
    return (
        (keys >> _SHINGLE_BITS).view(np.int64),
        keys & ((1 << _SHINGLE_BITS) - 1),
        counts,
    )


def _assign_classes(docs: DataFrame, config: DocumentSimilarityConfig) -> DataFrame:
    """Return each row's `doc` key with its class representative (`first`) and `class_size`."""
    keyed_docs = docs.select(document_key(), "text")
    schema = "bag binary, load long, bands array<long>"
    sketches = stored(
        map_texts(keyed_docs, lambda texts: _compute_sketches(texts, config), schema)
    )
    agg_exprs = [
        F.min("doc").alias("doc"),
        first("load").alias("load"),
        first("bands").alias("bands"),
    ]
    bags = numbered(
        sketches.groupBy("bag").agg(*agg_exprs, count("*").alias("copies")), "node"
    )

    components = _cluster_similar_bags(keyed_docs, bags, config)
    labelled = stored(
        with_component(bags.select("node", "bag", "doc", "copies"), components)
    )
    classes = labelled.groupBy("component").agg(
        F.min("doc").alias("first"), F.sum("copies").alias("class_size")
    )
    bag_classes = stored(
        lookup_join(labelled, classes, "component").select(
            "bag", "copies", "first", "class_size"
        )
    )
    return lookup_join_with_counts(
        sketches.select("doc", "bag"), bag_classes, "bag", count="copies"
    )


def _compute_sketches(texts: list[str], config: DocumentSimilarityConfig) -> tuple:
    """Compute each text's 128-bit bag fingerprint, load and LSH band hashes."""
    text_idx, shingles, counts = count_shingles(texts, config.shingle_words)
    offsets = np.searchsorted(text_idx, np.arange(len(texts)))
    weighted_hashes = mix64(mix64(shingles) + counts.view(np.uint64))
    fingerprints = np.add.reduceat(
        np.column_stack([weighted_hashes, mix64(weighted_hashes)]), offsets
    )

    signatures = dart_minhash(
        text_idx, shingles, counts, len(texts), config.bands * config.rows
    )
    bands = np.arange(config.bands, dtype=np.uint64)
    for row in np.hsplit(signatures, config.rows):
        bands = mix64(bands + row)
    loads = np.add.reduceat(counts, offsets) + _DOCUMENT_LOAD
    return (
        [fingerprint.tobytes() for fingerprint in fingerprints],
        loads,
        matrix_to_list_array(bands.view(np.int64)),
    )


def _cluster_similar_bags(
    keyed_docs: DataFrame, bags: DataFrame, config: DocumentSimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each distinct bag that matches at least one other."""

    def find_edges(block: pa.Table) -> pa.Table:
        return _find_spanning_links(block, config)

    # Merge buckets with the same leader so that a text is shuffled once, however many bands match.
    bucketed = shared_buckets(
        bags.select("node", "load", explode("bands").alias("bucket"))
    )
    members = stored(bucketed.selectExpr("leader AS bucket", "node", "load").distinct())
    candidates = (
        bags.join(members, "node", "left_semi")
        .select("doc", "node")
        .hint("shuffle_hash")
    )
    texts = stored(keyed_docs.join(candidates, "doc").select("node", "text").distinct())

    block_counts = members.groupBy("bucket").agg(
        ceil(F.sum("load") / _BLOCK_LOAD).alias("blocks")
    )
    sized_members = stored(lookup_join(members, block_counts, "bucket"))
    blocks = col("blocks")
    block_ids = when(expr("node = bucket"), sequence(lit(0), blocks - 1)).otherwise(
        array(spread(blocks))
    )
    block_rows = sized_members.join(texts, "node").select(
        "bucket", explode(block_ids).alias("block"), "node", "text"
    )
    components = components_of(
        block_rows.groupBy("bucket", "block").applyInArrow(
            find_edges, "node long, other long"
        )
    )

    tiles = open_tiles(
        sized_members.where(blocks > 1).drop("blocks"), components, _BLOCK_LOAD
    ).join(texts, "node")
    tile_groups = tiles.selectExpr(*TILE_KEYS, "component AS node", "text").groupBy(
        *TILE_KEYS
    )
    return merge_components(
        components, tile_groups.applyInArrow(find_edges, "node long, other long")
    )


def _find_spanning_links(block: pa.Table, config: DocumentSimilarityConfig) -> pa.Table:
    """Return an edge from each non-root `node` in a block to the root of its connected component."""
    nodes = block["node"].to_numpy()
    texts = block["text"].fill_null("").to_pylist()
    is_similar = (
        _weighted_jaccard_matrix(texts, config.shingle_words)
        >= config.threshold - _ROUNDING
    )
    roots = is_similar.argmax(axis=1)
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        roots = roots[np.where(is_similar, roots, len(roots)).min(axis=1)]
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]})


def _weighted_jaccard_matrix(texts: list[str], shingle_words: int) -> np.ndarray:
    """Compute exact pairwise weighted Jaccard similarities by treating each shingle occurrence as a set element."""
    text_idx, shingles, counts = count_shingles(texts, shingle_words)
    shingle_idx, _, elements = expand_hashes(shingles, counts)
    order = np.argsort(elements)
    rows = text_idx[shingle_idx[order]]
    is_repeat = np.diff(elements[order]) == 0
    sizes = np.bincount(rows)

    # Only elements shared by multiple texts need a column.
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    rows = rows[equals_prev | equals_next]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1
    intersections = np.zeros((len(texts), len(texts)))
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, width := _MATRIX_CELLS // len(texts)):
        entries = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(texts), min(width, n_columns - start)), np.float32)
        incidence[rows[entries], columns[entries] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
