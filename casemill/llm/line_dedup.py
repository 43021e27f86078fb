"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

Each line is tokenized into lowercase alphanumeric words. Exact duplicates are collapsed first, then the distinct lines
are bucketed in two ways. Combinations of blocks of a 64-bit SimHash find the closest duplicates (Manku, Jain and Das
Sarma, WWW 2007). Prefix filtering finds the rest by indexing enough of each line's rarest word shingles that any two
similar lines share one (Xiao, Wang and Lin, VLDB 2008). A shingle bucket with many dissimilar lines is split further
by their rarest words. Candidate pairs are verified by word-level edit distance, and the verified links are grouped
into connected components, which match those of an all-pairs comparison.

Text is shuffled only to fetch the distinct lines and rewrite documents. All other steps shuffle hashes and numbers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from casemill.functions.nested import with_value
from casemill.llm.documents import (
    document_key,
    key_documents,
    eager_shuffle_cleanup,
    stored,
    materialize_results,
    stores_result,
)
from casemill.llm.grouping import (
    TILE_KEYS,
    components_of,
    merge_components,
    open_buckets,
    open_tiles,
    shared_buckets,
    with_component,
)
from casemill.operators.shaping import union_all
from casemill.operators.skew import HotKeys, lookup_join_with_counts, lookup_join
from casemill.session import default_settings, estimate_size_bytes, fits_broadcast

_WORD = r"[\p{LD}\p{M}]+"
_BITS = 64
_ROUNDING = 1e-9
_BLOCK_LINES = 256
_PIECE_WORDS = 500

# A bucket with at most this many lines outside its largest component has few enough pairs to materialize.
_FEW_OUTSIDE = 32

# A word's code is 31 bits of its hash. Twenty of them, laid out as a surrogate pair, encode it as one character.
_CODE_BITS = 0x7FFFFFFF
_CHARACTER_BITS = 0x03FF03FF

# The high bits of a line's node id hold its word count, capped at 255.
_NODE_LENGTH_SHIFT = 55

# Number of hash bits in a shingle's bucket id. The bits above them encode the shingle's frequency.
_RUN_HASH_BITS = 50

# Columns that hold the 256-bit bitmap of a line's words.
_BITMAP = tuple(f"bits_{part}" for part in range(4))

# Longer lines saturate that bitmap, so they also get one with at least two bits per word, up to `_WIDE_PARTS` longs.
_LONG_WORDS = 128
_WIDE_PARTS = 64

# Keys and candidates are shuffled in sequential batches about the size of the stored codes, within these bounds.
_MIN_PASS_BYTES = 64 << 20
_MAX_PASSES = 16

# Estimated shuffle sizes of a shingle key, a string-encoded word, and a row with a line's bitmaps.
_KEY_BYTES = 15
_SPELLED_BYTES = 8
_OUTLINE_BYTES = 80

# Fraction of lines sampled to detect buckets too large for one task. It affects only the query plan.
_PLANNING_SHARE = 0.02

# Intermediate data is mostly hashes, for which Parquet dictionary encoding is slow and saves little space.
_STORAGE_SETTINGS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Settings for near-duplicate line detection.

    Two lines are linked if their word-level edit distance is at most `1 - min_similarity` times the longer's length.

    The other fields affect only how early a link is found. Lines share a SimHash bucket if all but `max_distance` of
    their fingerprints' `blocks` match, which is guaranteed when the Hamming distance is at most `max_distance`.
    At a distance of 2, 4 blocks give 6 keys of 32 bits and 6 give 15 of 42; at a distance of 3, 6 give 20 of 32.
    """

    min_similarity: float = 0.8
    max_distance: int = 2
    blocks: int = 4

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < self.blocks <= _BITS
            and 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "there must be more blocks than max_distance, and a similarity above 0 and up to 1"
            )

    def key_masks(self) -> list[int]:
        """Return a signed 64-bit mask for each combination of blocks used as a join key."""
        blocks = [
            sum(1 << bit for bit in range(offset, _BITS, self.blocks))
            for offset in range(self.blocks)
        ]
        masks = map(sum, combinations(blocks, self.blocks - self.max_distance))
        return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]

    def allowed_edits(self, max_length: Column) -> Column:
        """Return the maximum edit distance allowed when the longer of two lines has `max_length` words."""
        return floor(max_length * (1 - self.min_similarity) + _ROUNDING).cast("int")


def dedup_lines(
    docs: DataFrame, likeness: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Deduplicate lines, returning `doc_id`, the new `text`, `lines_kept` and `lines_removed` for each input row.

    Each duplicate group keeps its first line in the document with the smallest id, with null ids first. Lines with no
    words are always kept and not counted, so null and empty texts are unchanged. Rows with the same id and text are
    one document and get the same result. Lines of any length are compared in full, extra columns are ignored, and
    empty input returns no rows.
    """
    return _rewrite_documents(docs, likeness).select(
        "row.doc_id", "text", "lines_kept", "lines_removed"
    )


def drop_repeated_lines(
    docs: DataFrame, likeness: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return `docs` with `text` deduplicated as in `dedup_lines`, dropping rows whose lines were all removed."""
    remaining = _rewrite_documents(docs, likeness).where(
        "lines_kept > 0 OR lines_removed = 0"
    )
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return `place` (`doc`, 0-based `line`), `n_words`, a `content` hash and `fingerprint` for each line with words.

    The SimHash counts each distinct word once; otherwise frequent words would make all long lines look similar.
    """
    # Generator output is computed once; a plain projection would be re-evaluated for each row exploded later.
    split = docs.select(
        _inline_columns(document_key(), F.split("text", "\n").alias("lines"))
    )
    lines = split.select("doc.*", posexplode_outer("lines").alias("line", "text"))
    keys = ["doc_id", "text_hash", "line"]
    hashed = lines.select(
        *keys,
        transform(_tokenize(col("text")), lambda word: xxhash64(word)).alias("words"),
    )
    summary_cols = F.size("words").alias("n_words"), xxhash64("words").alias("content")
    features = hashed.select(
        *keys, _inline_columns(*summary_cols, array_distinct("words").alias("votes"))
    )
    return _simhash(features, [*keys, "n_words", "content"]).selectExpr(
        "struct(struct(doc_id, text_hash) AS doc, line) AS place",
        "n_words",
        "content",
        "fingerprint",
    )


def _simhash(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return `keys` and a SimHash `fingerprint`, the bitwise majority of `votes`, for each row with non-empty `votes`.

    Counters are bit-packed: hashes are summed seven at a time in 4-bit fields, and those sums in 32-bit fields.
    """
    nibble_lsbs = f"{0x1111111111111111}L"
    half_lsbs = 1 | 1 << _BITS // 2
    bits = range(_BITS // 2)
    start = explode(
        F.expr("if(size(votes) > 0, sequence(0, size(votes) - 1, 7), NULL)")
    ).alias("start")
    chunks = rows.select("*", start).selectExpr(
        *keys,
        "size(votes) AS voters",
        *[f"nvl(get(votes, start + {n}), 0L) AS vote_{n}" for n in range(7)],
    )
    sums = [
        " + ".join(f"(shiftright(vote_{n}, {bit}) & {nibble_lsbs})" for n in range(7))
        for bit in range(4)
    ]
    partials = chunks.selectExpr(
        *keys, "voters", *[f"{expr} AS tally_{bit}" for bit, expr in enumerate(sums)]
    )
    counts = [
        f"sum(shiftright(tally_{bit % 4}, {bit - bit % 4}) & {15 * half_lsbs}L) AS ones_{bit}"
        for bit in bits
    ]
    # Adding the bias to a count carries into bit 30 of its field if and only if the count is a majority.
    bias = f"({2**30 - 1} - shiftright(max(voters), 1)) * {half_lsbs}L AS lift"
    majority = " | ".join(
        f"shiftleft(shiftright(ones_{bit} + lift, 30) & {half_lsbs}L, {bit})"
        for bit in bits
    )
    return (
        partials.groupBy(*keys)
        .agg(*map(F.expr, [bias, *counts]))
        .selectExpr(*keys, f"{majority} AS fingerprint")
    )


def _rewrite_documents(docs: DataFrame, likeness: LineSimilarityConfig) -> DataFrame:
    """Return each document's original `row`, its deduplicated `text`, and its kept and removed line counts."""
    kept_indices = coalesce("kept", array().cast("array<int>"))

    def rewrite(lines: Column) -> Column:
        def build_result(wordless_indices: Column) -> Column:
            output_lines = transform(
                sort_array(concat(kept_indices, wordless_indices)),
                lambda i: get(lines, i),
            )
            n_removed = zeroifnull(
                array_size(lines) - array_size(wordless_indices) - F.size(kept_indices)
            )
            return struct(
                array_join(output_lines, "\n"), F.size(kept_indices), n_removed
            )

        indices = transform(lines, lambda line, i: when(~line.rlike(_WORD), i))
        return with_value(array_compact(indices), build_result)

    with default_settings(docs.sparkSession, _STORAGE_SETTINGS):
        kept_lines = _select_lines_to_keep(docs, likeness).select(
            "place.doc.*", "place.line"
        )
        grouped = _collect_by_key(
            kept_lines, ["text_hash", "doc_id"], col("line"), "kept"
        )
        kept_by_doc = stored(
            grouped.selectExpr("struct(doc_id, text_hash) AS doc", "kept")
        )
    rows = key_documents(docs).join(kept_by_doc.hint("shuffle_hash"), "doc", "left")
    result = inline(array(with_value(F.split("row.text", "\n"), rewrite)))
    return rows.select("row", result.alias("text", "lines_kept", "lines_removed"))


def _select_lines_to_keep(docs: DataFrame, likeness: LineSimilarityConfig) -> DataFrame:
    """Return the `place` of each unique line and of the first line in each duplicate group."""
    by_content = fingerprint_lines(docs).groupBy("content", "fingerprint", "n_words")
    # Shorter lines get smaller node ids, so a bucket's leader has the least content beyond what its members share.
    length = least("n_words", lit(255)).cast("long")
    node_id = shiftleft(length, _NODE_LENGTH_SHIFT) + monotonically_increasing_id()
    lines = stored(
        by_content.agg(F.min("place").alias("place"))
        .drop("content")
        .withColumn("node", node_id)
    )
    components = _cluster_similar_lines(docs, lines, likeness).hint("shuffle_hash")
    representatives = (
        lines.join(components, "node")
        .groupBy("component")
        .agg(F.min("place").alias("place"))
    )
    return (
        lines.join(components, "node", "left_anti")
        .select("place")
        .union(representatives.select("place"))
    )


@stores_result
def _cluster_similar_lines(
    docs: DataFrame, lines: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each distinct line that has a near-duplicate."""
    simhash_members, members, coded = materialize_results(
        docs.sparkSession, lambda: _find_candidates(docs, lines, likeness)
    )
    bitmaps = _build_word_bitmaps(coded)

    def prefilter_pairs(candidates: DataFrame) -> DataFrame:
        return stored(
            _join_pair_lines(candidates, bitmaps)
            .where(_passes_prefilter(likeness))
            .select("node", "other")
        )

    @stores_result
    def find_leader_links(members: DataFrame) -> DataFrame:
        length, leader_length = (
            shiftright(name, _NODE_LENGTH_SHIFT) for name in ("node", "leader")
        )
        eligible = members.where("node != leader").where(
            length - leader_length <= likeness.allowed_edits(length)
        )
        candidates = stored(eligible.selectExpr("node", "leader AS other").distinct())
        pairs = union_all(
            map(
                prefilter_pairs,
                _batch_by_key(
                    candidates, "node", candidates.count() * _OUTLINE_BYTES, coded
                ),
            )
        )
        return _filter_similar_pairs(pairs, coded, likeness)

    components = components_of(find_leader_links(simhash_members.unionByName(members)))

    # Similar lines always share a shingle bucket, so the SimHash buckets need no further search.
    members = open_buckets(members, components)
    if members.isEmpty():
        return components
    members = _merge_overlapping_buckets(members, components)
    is_oversized = col("outside") > _BLOCK_LINES
    if not members.where(is_oversized).isEmpty():
        sub_buckets = _split_buckets_by_word(
            members.where(is_oversized), coded, likeness
        )
        links = find_leader_links(_find_unlinked_members(sub_buckets, components))
        for _ in range(2):
            links = with_component(links, components).selectExpr(
                "other AS node", "component AS other"
            )
        components = merge_components(components, links.where("node != other"))
        members = members.where(~is_oversized).unionByName(
            open_buckets(sub_buckets, components)
        )

    tiles = stored(
        open_tiles(members.withColumn("load", lit(1)), components, _BLOCK_LINES)
    )
    is_sparse = col("outside") <= _FEW_OUTSIDE
    links = _find_sparse_tile_links(tiles.where(is_sparse), coded, bitmaps, likeness)
    if not tiles.where(~is_sparse).isEmpty():
        links = links.union(
            _find_dense_tile_links(tiles.where(~is_sparse), coded, bitmaps, likeness)
        )
    return merge_components(components, links.toDF("node", "other"))


def _find_candidates(
    docs: DataFrame, lines: DataFrame, likeness: LineSimilarityConfig
) -> list[DataFrame]:
    """Return the SimHash `shared_buckets`, the shingle `shared_buckets`, and the encoded lines found in either."""
    simhash_members = _build_simhash_buckets(
        _filter_by_min_length(lines, likeness), likeness
    )
    coded = _encode_lines(docs, lines, likeness)
    shingle_members = shared_buckets(_select_rarest_shingles(coded, likeness))
    return [
        simhash_members,
        shingle_members,
        _filter_by_nodes(coded, simhash_members.unionByName(shingle_members)),
    ]


@stores_result
def _build_simhash_buckets(
    lines: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Build the SimHash `shared_buckets`. Most buckets are singletons, so their entries are shuffled only once."""

    def build_entries(lines: DataFrame) -> DataFrame:
        return lines.select(
            explode(array(*map(_simhash_bucket, likeness.key_masks()))).alias("bucket"),
            "node",
        )

    hot_keys = _find_hot_buckets(lines, build_entries)
    window = Window.partitionBy("bucket")
    regular_entries, hot_entries = hot_keys.split(build_entries(lines))
    bucket_stats = {
        "leader": F.min("node").over(window),
        "size": F.count("*").over(window),
    }
    members = regular_entries.withColumns(bucket_stats).where("size > 1")
    return members.unionByName(shared_buckets(hot_entries)) if hot_keys else members


def _find_hot_buckets(
    lines: DataFrame, build_entries: Callable[[DataFrame], DataFrame]
) -> HotKeys:
    """Sample the lines to find which buckets from `build_entries` are too large for one task."""
    with eager_shuffle_cleanup(lines.sparkSession):
        return HotKeys.find(
            build_entries(lines.sample(_PLANNING_SHARE, seed=0)), "bucket"
        )


@stores_result
def _merge_overlapping_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Merge heavily overlapping `open_buckets` where that does not increase the number of pairs to compare.

    Lines that share a passage appear in one bucket per shingle of it, with a few lines missing from each. A bucket's
    `target` is its first member's bucket with the highest `outside` count. Buckets with the same target are merged.
    """
    targets = members.groupBy("node").agg(
        xxhash64(F.max(struct("outside", "bucket"))).alias("target")
    )
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("node"), F.count("*").alias("size")
    )
    buckets = stored(leaders.join(targets, "node").drop("node"))
    with_target = lookup_join_with_counts(
        members, buckets.hint("shuffle_hash"), "bucket", count="size"
    )
    target_members = stored(
        with_component(
            with_target.groupBy("target", "node").agg(F.sum("outside").alias("pairs")),
            components,
        )
    )

    n_pairs = F.sum("pairs").alias("pairs")
    component_stats = target_members.groupBy("target", "component").agg(
        F.count("*").alias("size"), n_pairs
    )
    target_stats = component_stats.groupBy("target").agg(
        F.expr("sum(size) AS size"), F.expr("sum(size) - max(size) AS outside"), n_pairs
    )
    mergeable = stored(target_stats.where("size * outside <= pairs").drop("pairs"))
    merged = lookup_join_with_counts(
        target_members, mergeable, "target", count="size"
    ).selectExpr("target AS bucket", "node", "outside")
    unmerged = stored(buckets.join(mergeable, "target", "left_anti").drop("target"))
    return merged.unionByName(
        lookup_join_with_counts(
            members, unmerged.hint("shuffle_hash"), "bucket", count="size"
        ).drop("size")
    )


def _find_unlinked_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `node` and `leader` for members that are not yet in their leader's component."""
    leader_pairs = stored(
        with_component(members.select("node", "leader"), components).distinct()
    )
    joined = lookup_join(
        leader_pairs,
        components.toDF("leader", "leader_component"),
        "leader",
        how="left",
    )
    return joined.where("component != coalesce(leader_component, leader)").select(
        "node", "leader"
    )


@stores_result
def _find_sparse_tile_links(
    tiles: DataFrame,
    coded: DataFrame,
    outlines: DataFrame,
    likeness: LineSimilarityConfig,
) -> DataFrame:
    """Return `component` and `other_component` for similar lines in `open_tiles` with few pairs per line."""

    def generate_pairs(batch: DataFrame) -> DataFrame:
        pairs = _generate_tile_pairs(batch.join(outlines, "node"), likeness)
        return stored(
            pairs.select("node", "other", "component", "other_component").distinct()
        )

    pairs = stored(
        union_all(map(generate_pairs, _batch_tiles(tiles, coded))).distinct()
    )
    return _filter_similar_pairs(pairs, coded, likeness).select(
        "component", "other_component"
    )


@stores_result
def _find_dense_tile_links(
    tiles: DataFrame,
    coded: DataFrame,
    outlines: DataFrame,
    likeness: LineSimilarityConfig,
) -> DataFrame:
    """Find links like `_find_sparse_tile_links`, for tiles with too many pairs to materialize or shuffle.

    Each pair is verified where it is generated, in the first bucket its lines share. A line's words are sent to a tile
    only if it passes the prefilter with another line in that tile.
    """

    def filter_candidates(batch: DataFrame) -> DataFrame:
        rows = batch.join(outlines, "node")
        same_tile = [col(name) == col(f"other_{name}") for name in TILE_KEYS]
        can_pair = F.expr(
            "other_block = low + high - block AND component != other_component"
        )
        return stored(
            rows.join(
                _alias_as_other(rows),
                [*same_tile, can_pair, _passes_prefilter(likeness)],
                "left_semi",
            )
        )

    candidates = union_all(map(filter_candidates, _batch_tiles(tiles, coded)))
    buckets = candidates.groupBy("node").agg(collect_set("bucket").alias("buckets"))
    line_strings = stored(
        _encode_as_strings(_filter_by_nodes(coded, candidates)).join(buckets, "node")
    )

    def find_links(batch: DataFrame) -> DataFrame:
        pairs = _generate_tile_pairs(batch.join(line_strings, "node"), likeness)
        unique_pairs = pairs.where(
            "array_min(array_intersect(buckets, other_buckets)) = bucket"
        )
        return stored(
            _verified(unique_pairs, likeness)
            .select("component", "other_component")
            .distinct()
        )

    word_bytes = 2 * (candidates.agg(F.sum("n_words")).first()[0] or 0) * _SPELLED_BYTES
    return union_all(
        map(find_links, _batch_by_key(candidates, "bucket", word_bytes, coded))
    )


def _batch_tiles(tiles: DataFrame, coded: DataFrame) -> list[DataFrame]:
    """Split the tiles into batches small enough to self-join with their lines' bitmaps attached."""
    return _batch_by_key(tiles, "bucket", 2 * tiles.count() * _OUTLINE_BYTES, coded)


def _generate_tile_pairs(rows: DataFrame, likeness: LineSimilarityConfig) -> DataFrame:
    """Generate each tile's pairs of lines that are in different components and pass the bitmap prefilter."""
    pairs = rows.where("block = low").join(
        _alias_as_other(rows.where("block = high"), *TILE_KEYS), list(TILE_KEYS)
    )
    is_candidate = F.expr(
        "component != other_component AND (low != high OR node < other)"
    )
    return pairs.where(is_candidate & _passes_prefilter(likeness))


def _filter_similar_pairs(
    pairs: DataFrame, coded: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Filter the materialized `pairs` to those whose `node` and `other` lines are similar."""
    line_strings = stored(
        _encode_as_strings(
            _filter_by_nodes(
                coded, pairs.select(explode(array("node", "other")).alias("node"))
            )
        )
    )
    return _verified(_join_pair_lines(pairs, line_strings), likeness).select(
        *pairs.columns
    )


def _alias_as_other(lines: DataFrame, *join_keys: str) -> DataFrame:
    """Alias the right side of a pair: rename `node` to `other` and prefix the rest, except `join_keys`, with `other_`."""
    renames = {
        name: f"other_{name}" for name in lines.columns if name not in join_keys
    } | {"node": "other"}
    return lines.withColumnsRenamed(renames)


def _join_pair_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Join the materialized `pairs` to `lines` twice, once for `node` and once for `other`."""
    return lookup_join(pairs, _alias_as_other(lines), "other").join(lines, "node")


def _filter_by_min_length(
    lines: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Keep the lines that are long enough to have a near-duplicate."""
    return lines.where(likeness.allowed_edits(col("n_words") + 1) > 0)


def _batch_by_key(
    rows: DataFrame, key: str, shuffle_bytes: int, coded: DataFrame
) -> list[DataFrame]:
    """Split rows into batches by a hash of `key`, so only one batch's shuffle data needs to be on disk at a time."""
    n_batches = min(
        shuffle_bytes // max(estimate_size_bytes(coded), _MIN_PASS_BYTES) + 1,
        _MAX_PASSES,
    )
    return [
        rows.where(pmod(xxhash64(key), lit(n_batches)) == batch_id)
        for batch_id in range(n_batches)
    ]


def _encode_lines(
    docs: DataFrame, lines: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Return `node`, `n_words` and hashed word `codes` for each line long enough to have a near-duplicate."""
    positions = _filter_by_min_length(lines, likeness).select(
        "place.*", "node", "n_words"
    )
    # Plain numeric join keys let the window reuse the join's partitioning, so the text is shuffled only once.
    keys = {"id_hash": xxhash64("doc.doc_id"), "text_hash": col("doc.text_hash")}
    texts, positions = (
        df.withColumns(keys).drop("doc")
        for df in (docs.select(document_key(), "text"), positions)
    )
    lines_by_doc = _collect_by_key(
        positions, list(keys), struct("node", "n_words", "line"), "wanted"
    )
    source_docs = texts.join(lines_by_doc.hint("shuffle_hash"), list(keys))
    # Duplicate rows contain the same lines, so keep only one.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    source_docs = source_docs.withColumn("copy", row_number).where("copy = 1")

    def extract_lines(texts: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("line", get(texts, line["line"]))
        )

    def encode_word(word: Column) -> Column:
        return xxhash64(word).bitwiseAND(_CODE_BITS).cast("int")

    extracted = source_docs.select(
        inline(with_value(F.split("text", "\n"), extract_lines))
    )
    return stored(
        extracted.select(
            "node",
            "n_words",
            transform(_tokenize(col("line")), encode_word).alias("codes"),
        )
    )


def _collect_by_key(
    rows: DataFrame, keys: list[str], value: Column, name: str
) -> DataFrame:
    """Collect each key's values into a list.

    The values are scattered across partitions, so partial aggregation before the shuffle would not help.
    """
    return rows.repartition(*keys).groupBy(*keys).agg(collect_list(value).alias(name))


def _filter_by_nodes(coded: DataFrame, nodes: DataFrame) -> DataFrame:
    """Semi-join the encoded lines to `nodes`. If `nodes` is small enough to broadcast, no codes are shuffled."""
    nodes = stored(nodes.select("node").distinct())
    return coded.join(
        nodes if fits_broadcast(nodes) else nodes.hint("shuffle_hash"),
        "node",
        "left_semi",
    )


def _build_word_bitmaps(coded: DataFrame) -> DataFrame:
    """Return each line's `node`, `n_words` and word bitmap, plus a larger `wide_bits` bitmap for long lines."""
    is_long = col("n_words") > _LONG_WORDS
    bit = "shiftleft(1L, code & 63)"
    size = when(
        is_long,
        F.expr(f"least(shiftleft(1, int(ceil(log2(n_words / 32)))), {_WIDE_PARTS})"),
    ).otherwise(1)
    words = coded.withColumn("size", size).select(
        "node", "n_words", "size", explode("codes").alias("code")
    )
    narrow = [
        f"bit_or(if((code & 192) = {64 * part}, {bit}, 0L)) AS {name}"
        for part, name in enumerate(_BITMAP)
    ]
    parts = F.expr("map_from_entries(collect_list(struct(part, bits))) AS parts")
    bitmaps = (
        words.groupBy(
            "node", "n_words", "size", pmod(F.hash("code"), "size").alias("part")
        )
        .agg(*map(F.expr, narrow), F.expr(f"bit_or({bit}) AS bits"))
        .groupBy("node", "n_words", "size")
        .agg(*[bit_or(name).alias(name) for name in _BITMAP], parts)
    )
    wide = F.expr("transform(sequence(0, size - 1), part -> nvl(parts[part], 0L))")
    return stored(
        bitmaps.select(
            "node", "n_words", *_BITMAP, when(is_long, wide).alias("wide_bits")
        )
    )


def _shingle_offsets(likeness: LineSimilarityConfig) -> list[int]:
    """Return the word offsets of the widest shingle, up to 4 words, for which similar lines must share a shingle."""
    max_edit_ratio = 1 - likeness.min_similarity
    return [0, -1, 1, 2][
        : next(
            (width for width in (4, 3, 2) if width * (max_edit_ratio + _ROUNDING) < 1),
            1,
        )
    ]


def _shingle_at(position: Column, likeness: LineSimilarityConfig) -> list[Column]:
    """Return the `codes` of the shingle at `position`, zero-padded beyond the ends of the line."""
    return [
        coalesce(get("codes", position + offset), lit(0))
        for offset in _shingle_offsets(likeness)
    ]


def _find_shared_shingles(
    coded: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Return `bucket` and `node` for every occurrence of a shingle shared by multiple lines.

    Rarer shingles get smaller bucket ids. Most shingles occur only once, so they are shuffled only once. A bucket id
    is derived from the lines that contain the shingle, so shingles shared by the same lines collapse into one bucket.
    """
    key_bytes = (coded.agg(F.sum("n_words")).first()[0] or 0) * _KEY_BYTES

    def build_entries(lines: DataFrame) -> DataFrame:
        words = lines.select("*", posexplode("codes").alias("at", "code"))
        return words.select(
            xxhash64(*_shingle_at(col("at"), likeness)).alias("bucket"), "node", "code"
        )

    def filter_shared(batch: DataFrame) -> DataFrame:
        aggs = {
            "size": F.count("*"),
            "first": F.min("node"),
            "last": F.max("node"),
            "sum": F.sum(F.hash("node")),
        }
        shingles = batch.withColumns(
            {name: agg.over(Window.partitionBy("bucket")) for name, agg in aggs.items()}
        )
        return stored(
            shingles.where("first < last").select(
                _rarity_sort_key(xxhash64("first", "last", "sum")), "node"
            )
        )

    hot_keys = _find_hot_buckets(coded, build_entries)
    batches = (
        hot_keys.split(batch.drop("code"))[0]
        for batch in _batch_by_key(build_entries(coded), "code", key_bytes, coded)
    )
    shared_shingles = union_all(map(filter_shared, batches))
    if not hot_keys:
        return shared_shingles
    _, hot_entries = hot_keys.split(build_entries(coded).drop("code"))
    return shared_shingles.unionByName(
        shared_buckets(stored(hot_entries)).select(
            _rarity_sort_key(col("bucket")), "node"
        )
    )


def _rarity_sort_key(name: Column) -> Column:
    """Build a `bucket` id that sorts by the log of the shingle's frequency (`size`), then by the hash `name`."""
    frequency_bits = shiftleft(floor(log2("size") * 128), _RUN_HASH_BITS)
    return (frequency_bits + shiftrightunsigned(name, _BITS - _RUN_HASH_BITS)).alias(
        "bucket"
    )


@stores_result
def _select_rarest_shingles(
    coded: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Return `bucket` and `node` for enough of each line's rarest shared shingles that similar lines share one.

    This is prefix filtering. An edit changes at most `width` shingles, so a similar line lacks at most a fraction
    `width * (1 - min_similarity)` of a line's shingles, and never all of them. The rarest shingle two such lines share
    sorts before all the others they share, so each line can skip that many of its most frequent shingles. A line that
    shares only stock phrases with other lines is left with none.
    """
    max_missing = likeness.allowed_edits(
        col("n_words").cast("long") * len(_shingle_offsets(likeness))
    )
    min_overlap = coded.select(
        "node", (col("n_words") - max_missing).alias("least_shared")
    )
    shingles = _collect_by_key(
        _find_shared_shingles(coded, likeness), ["node"], col("bucket"), "runs"
    )
    eligible = shingles.join(min_overlap.hint("shuffle_hash"), "node").where(
        "size(runs) >= least_shared"
    )
    prefix = F.expr("slice(sort_array(runs), 1, size(runs) - least_shared + 1)")
    return eligible.select(explode(array_distinct(prefix)).alias("bucket"), "node")


@stores_result
def _split_buckets_by_word(
    members: DataFrame, coded: DataFrame, likeness: LineSimilarityConfig
) -> DataFrame:
    """Split large buckets into `shared_buckets` by their members' rarest words, keeping similar lines together.

    Under one global word order, each line's prefix has one more word than a similar line can lack. Frequencies are
    counted over these lines only, so the content they were bucketed on, such as a quoted passage, sorts last.
    """
    bags = stored(
        _filter_by_nodes(coded, members).select(
            "node", with_value(sort_array("codes"), _occurrence_hashes).alias("bag")
        )
    )
    words = bags.select("node", explode("bag").alias("word"))
    with_counts = lookup_join_with_counts(
        words, stored(words.groupBy("word").count()), "word", count="count"
    )
    by_rarity = sort_array(collect_list(struct("count", "word")))
    prefixes = with_counts.groupBy("node").agg(
        F.slice(by_rarity, 1, likeness.allowed_edits(F.count("*")) + 1).alias("words")
    )
    shared_words = stored(
        prefixes.select("node", inline("words")).where("count > 1").drop("count")
    )
    entries = members.join(shared_words, "node").select(
        xxhash64("bucket", "word").alias("bucket"), "node"
    )
    return shared_buckets(stored(entries))


def _passes_prefilter(likeness: LineSimilarityConfig) -> Column:
    """Check whether two lines can be similar, using their lengths and bitmaps to lower-bound the edit distance.

    A bit set in only one line implies a word that must be substituted or deleted, and the shorter line also needs
    insertions. If two wide bitmaps differ in size, the smaller is repeated to match the larger.
    """
    max_length = greatest("n_words", "other_n_words")
    max_edits = likeness.allowed_edits(max_length)

    def min_edits(left: str, right: str) -> Column:
        missing = F.expr(
            " + ".join(f"bit_count({left}{part} & ~{right}{part})" for part in _BITMAP)
        )
        return missing + max_length - col(f"{left}n_words")

    def count_missing_wide_bits(left: str, right: str) -> Column:
        counts = f"transform({left}, (bits, part) -> bit_count(bits & ~get({right}, part % size({right}))))"
        return F.expr(f"aggregate({counts}, 0, (total, missing) -> total + missing)")

    wide_min_edits = (
        when(least("n_words", "other_n_words") <= _LONG_WORDS, 0)
        .when(
            col("n_words") == max_length,
            count_missing_wide_bits("wide_bits", "other_wide_bits"),
        )
        .otherwise(count_missing_wide_bits("other_wide_bits", "wide_bits"))
    )
    return (greatest(min_edits("", "other_"), min_edits("other_", "")) <= max_edits) & (
        wide_min_edits <= max_edits
    )


def _encode_as_strings(coded: DataFrame) -> DataFrame:
    """Return each line's `node`, its `words` encoded as a string, and its `bag` of words.

    Each word is encoded as a single character, out of about a million possible ones.
    """

    def to_surrogate_pair(code: Column) -> Column:
        return F.hex(
            code.bitwiseAND(_CHARACTER_BITS).cast("long").bitwiseOR(0xD800DC00)
        )

    characters = decode(
        unhex(array_join(transform("codes", to_surrogate_pair), "")), "UTF-16BE"
    )
    bag = with_value(sort_array("codes"), _occurrence_hashes)
    return coded.select("node", characters.alias("words"), bag.alias("bag"))


def _verified(pairs: DataFrame, likeness: LineSimilarityConfig) -> DataFrame:
    """Keep the pairs of string-encoded lines that are within the allowed edit distance."""
    # Bitmaps filter long or repetitive lines poorly, so prune by bag distance before computing the edit distance.
    max_length = greatest(F.size("bag"), F.size("other_bag"))
    min_edits = F.size(array_except("bag", "other_bag")) + max_length - F.size("bag")
    return pairs.where(
        when(
            min_edits <= likeness.allowed_edits(max_length),
            _is_within_edit_distance(likeness),
        )
    )


def _occurrence_hashes(codes: Column) -> Column:
    """Hash each of the sorted `codes` with its occurrence number, so repeats of a word get different hashes."""

    def hash_occurrences(starts: Column) -> Column:
        def hash_word(start: Column, i: Column) -> Column:
            count = coalesce(get(starts, i + 1), F.size(codes)) - start
            return transform(
                sequence(lit(1), count),
                lambda occurrence: F.hash(get(codes, start), occurrence),
            )

        return flatten(transform(starts, hash_word))

    first_indices = transform(
        codes, lambda code, i: when(~code.eqNullSafe(get(codes, i - 1)), i)
    )
    return with_value(array_compact(first_indices), hash_occurrences)


def _is_within_edit_distance(likeness: LineSimilarityConfig) -> Column:
    """Check whether `words` and `other_words` are within the allowed edit distance.

    Edit distance takes quadratic time, so long lines are first compared chunk by chunk, which gives an upper bound.
    The full distance is computed only if that bound exceeds the limit.
    """
    left, right = col("words"), col("other_words")
    max_length = greatest(F.length(left), F.length(right))
    max_edits = likeness.allowed_edits(max_length)

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        left_chunk, right_chunk = (
            substr(words, start, lit(_PIECE_WORDS)) for words in (left, right)
        )
        return acc + when(left_chunk == right_chunk, 0).otherwise(
            levenshtein(left_chunk, right_chunk)
        )

    upper_bound = aggregate(
        sequence(lit(1), max_length, lit(_PIECE_WORDS)), lit(0), add_chunk_distance
    )
    is_within_limit = call_function("levenshtein", left, right, max_edits) >= 0
    return when(
        (max_length > _PIECE_WORDS) & (upper_bound <= max_edits), True
    ).otherwise(is_within_limit)


def _tokenize(line: Column) -> Column:
    return regexp_extract_all(lower(line), lit(_WORD), 0)


def _simhash_bucket(mask: int) -> Column:
    return xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))


def _inline_columns(*columns: Column) -> Column:
    return inline(array(struct(*columns)))
