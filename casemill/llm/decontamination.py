"""Detect benchmark contamination in a corpus, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The masks are chosen so
that at least one seed avoids all substitutions in a window (Kucherov, Noé and Roytberg, "Multiseed
lossless filtration", 2005). Document seeds are joined to benchmark seeds, and each hit is verified using the context
words stored with the seed. A Bloom filter of bounded size drops nearly all non-matching seeds before the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    shiftrightunsigned,
    sort_array,
    struct,
)

from casemill.llm.batches import explode_texts, matrix_to_list_array
from casemill.llm.documents import document_key, key_documents, stored
from casemill.llm.words import Words

# Caps the Bloom filter at 2 ** 22 cells of 64 bits. Saturating it only lets more false positives reach the join.
_MAX_FILTER_BITS = 22
_PROBE_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if they match on `window` consecutive words with at most `substitutions` mismatches.

    Words are case-insensitive runs of letters and digits. Items shorter than the window must match exactly and in full;
    those under `min_words` are ignored as too short to be evidence. Masks that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self) -> None:
        if any(
            mask.strip("0") != mask or not 0 < len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("a mask must begin and end with 1 and fit the window")
        if not min(map(len, self.masks)) <= self.min_words <= self.window <= 32:
            raise ValueError(
                "min_words must lie between the shortest mask and the window, which is at most 32"
            )
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.seed_offsets()
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"no mask avoids substitutions at the positions {substituted}"
                )

    def seed_offsets(self) -> Iterator[list[int]]:
        """Yield the offsets of the 1 bits in each mask."""
        return (
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        )

    @property
    def context(self) -> range:
        """The offsets, relative to a seed's first word, that a window containing the seed can cover."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and the `overlaps` with `benchmark` (`item_id`, `text`) for each row of `docs`.

    Each overlap holds the `item_id` and the matching 0-based character range [`start`, `end`). Null and empty texts on
    either side never match. Duplicate items are reported once, while duplicate documents each get a row. Texts are
    never truncated and extra columns are ignored. With an empty benchmark, no row is contaminated.
    """
    overlap = struct("item_id", "start", "end")
    overlaps = (
        _find_overlap_spans(docs, benchmark, rule)
        .groupBy("doc")
        .agg(sort_array(collect_list(overlap)).alias("overlaps"))
    )
    joined = docs.select(document_key()).join(stored(overlaps), "doc", "left")
    return joined.selectExpr(
        "doc.doc_id",
        "overlaps IS NOT NULL AS contaminated",
        "nvl(overlaps, array()) AS overlaps",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of `docs` that `find_overlaps` would flag and return the rest unchanged."""
    contaminated = stored(
        _find_verified_hits(docs, benchmark, rule).select("doc").distinct()
    )
    return key_documents(docs).join(contaminated, "doc", "left_anti").select("row.*")


@dataclass(frozen=True)
class _SeedFilter:
    """A blocked Bloom filter: a seed's top `bits` select a cell, and its low bits select the bits to probe in it."""

    cells: np.ndarray
    bits: int

    @classmethod
    def of(cls, seeds: DataFrame) -> "_SeedFilter":
        bits = min(seeds.count().bit_length() + 3, _MAX_FILTER_BITS)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _PROBE_SHIFTS
        )
        occupied = (
            seeds.groupBy(shiftrightunsigned("seed", 64 - bits))
            .agg(bit_or(expr(bitmask_sql)))
            .toArrow()
        )
        cells = np.zeros(1 << bits, np.int64)
        cells[occupied[0].to_numpy()] = occupied[1].to_numpy()
        return cls(cells.view(np.uint64), bits)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the benchmark."""
        cells = self.cells.take((seeds >> (64 - self.bits)).view(np.int64))
        candidates = np.flatnonzero(cells != 0)
        bitmasks = reduce(
            or_, [1 << ((seeds[candidates] >> shift) & 63) for shift in _PROBE_SHIFTS]
        )
        return candidates[cells[candidates] & bitmasks == bitmasks]


def _compute_seeds(
    words: Words, rule: OverlapRule, bloom: _SeedFilter | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed positions and hashes for all masks, optionally pruned by a Bloom filter."""
    positions, seeds = map(
        np.concatenate, zip(*map(words.grams, rule.seed_offsets()), strict=True)
    )
    selected = bloom.passing(seeds) if bloom else slice(None)
    return positions[selected], seeds[selected].view(np.int64)


def _build_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    def extract_seeds(texts: list[str]) -> tuple:
        words = Words.of(texts)
        positions, seeds = _compute_seeds(words, rule)
        items = words.text_of[positions]
        context = words.around(words.hashes.view(np.int64), positions, rule.context, 0)
        return items, seeds, matrix_to_list_array(context), words.counts[items]

    output_ddl = "seed long, item_words array<long>, item_length long"
    seeds = explode_texts(
        benchmark.select("item_id", "text").distinct(), extract_seeds, output_ddl
    )
    return seeds.where(col("item_length") >= rule.min_words).distinct()


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return `doc`, `item_id`, `start` and `end` for the matching windows around each seed hit."""
    item_seeds = stored(_build_benchmark_seeds(benchmark, rule))
    bloom_bc = docs.sparkSession.sparkContext.broadcast(_SeedFilter.of(item_seeds))

    def extract_seeds(texts: list[str]) -> tuple:
        words = Words.of(texts)
        positions, seeds = _compute_seeds(words, rule, bloom_bc.value)
        per_word = (
            words.hashes.view(np.int64),
            words.starts.astype(np.int32),
            words.ends.astype(np.int32),
        )
        contexts = [
            matrix_to_list_array(words.around(values, positions, rule.context, 0))
            for values in per_word
        ]
        return words.text_of[positions], seeds, *contexts

    output_ddl = "seed long, words array<long>, starts array<int>, ends array<int>"
    hits = explode_texts(
        docs.select(document_key(), "text"), extract_seeds, output_ddl
    ).join(item_seeds, "seed")
    matched = _with_matched_words(hits, rule).where("matched != 0")
    first_set_bit = "bit_count((matched & -matched) - 1)"
    last_set_bit = "length(bin(matched)) - 1"
    return matched.selectExpr(
        "doc",
        "item_id",
        f"starts[{first_set_bit}] AS start",
        f"ends[{last_set_bit}] AS end",
    )


def _with_matched_words(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Add `matched`, a bitmask of the context positions whose words match within a window that satisfies `rule`."""

    def build_bitmask(condition: str) -> Column:
        return expr(
            " | ".join(
                f"if({condition.format(n)}, {1 << n}L, 0L)"
                for n in range(len(rule.context))
            )
        )

    windows = [
        ((1 << rule.window) - 1) << start
        for start in range(len(rule.context) - rule.window + 1)
    ]
    min_matches = rule.window - rule.substitutions
    window_exprs = [
        f"if(in_item & {w}L = {w}L AND bit_count(equal & {w}L) >= {min_matches}, {w}L, 0L)"
        for w in windows
    ]
    item_expr = "if(bit_count(equal & in_item) = item_length, in_item, 0L)"
    masks = {
        "in_item": build_bitmask("item_words[{0}] != 0"),
        "equal": build_bitmask("item_words[{0}] = words[{0}]"),
    }
    # Use a generator to stop the optimizer from inlining these long expressions at every reference.
    mask_cols = inline(
        array(struct(*[mask.alias(name) for name, mask in masks.items()]))
    )
    return hits.select("*", mask_cols).withColumn(
        "matched", expr(f"equal & ({' | '.join([*window_exprs, item_expr])})")
    )


def _find_overlap_spans(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Merge overlapping hits into spans for each document and benchmark item."""
    window_spec = Window.partitionBy("doc", "item_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        _find_verified_hits(docs, benchmark, rule)
        .groupBy("doc", "item_id", "start")
        .agg(F.max("end").alias("end"))
    )
    flagged = hits.withColumn("after_gap", col("start") > prev_max_end)
    spans = flagged.withColumn("span", count_if("after_gap").over(window_spec)).groupBy(
        "doc", "item_id", "span"
    )
    return spans.agg(F.min("start").alias("start"), F.max("end").alias("end"))
