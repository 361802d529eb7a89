"""Benchmark contamination detection using sliding-window SimHash and only Spark SQL functions.

Any document window with the same word count as a benchmark item is a potential match. Its SimHash
is looked up in a multi-index of item fingerprints, which returns all items within a Hamming
radius. These candidates are then verified by comparing shingles.

A window can only match an item if most of its shingles occur somewhere in the benchmark. This
cheap prefilter runs before fingerprinting and introduces no false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_remove,
    array_repeat,
    array_size,
    arrays_zip,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    sha1,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from cardscope.llm import simhash
from cardscope.llm.tables import Lookup
from cardscope.operators.skew import salted_join
from cardscope.storage.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_MIN_TILE_SIZE = 256
# Prefix sums per shingle: the SimHash counters, followed by the count of shingles that hit a benchmark hash slot.
_NUM_SUMS = simhash.COUNTERS + 1


@dataclass(frozen=True)
class _PreparedBenchmark:
    """Benchmark items, their distinct shingle counts, and the hash slots occupied by their shingles."""

    items: DataFrame
    sizes: list[int]
    slots: DataFrame
    slot: Column
    shingle_words: int
    threshold: Fraction


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 17,
    blocks: int = 6,
    slot_bits: int = 24,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `item_id`, `first_word`, `last_word` and `similarity` of each matching document-item pair.

    `benchmark` must have `item_id` and `text` columns. Words are case-insensitive alphanumeric
    tokens, indexed from 0. Similarity is the frequency-weighted Jaccard index over shingles between
    the item and a window with the same word count, or the whole document if it is shorter. The most
    similar window that meets the threshold is reported, with ties broken by earliest position.

    All fingerprints within Hamming distance `radius` are compared, regardless of `blocks`. This
    covers every exact copy and about 99.5% of near-duplicates that just meet the default
    threshold. At most 2**slot_bits hash slots of benchmark shingles are broadcast.

    Null texts, texts shorter than a shingle and documents with a null id never match. Duplicate
    rows count once, and other columns are ignored.
    """
    prepared = _prepare_benchmark(
        benchmark, shingle_words, Fraction(threshold).limit_denominator(1000), slot_bits
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    doc_passages = materialize(_find_candidate_passages(texts, prepared), "passages")
    passages = doc_passages.select("passage", "words", "is_whole").distinct()

    keys = simhash.block_keys("fingerprint", col("size"), blocks)
    probes = _fingerprint_windows(passages, prepared).withColumn("key", explode(keys))
    candidates = (
        Lookup(_build_hamming_index(prepared, radius, blocks), "key")
        .join(probes)
        .filter(
            bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint"))) <= radius
        )
        .groupBy("passage", "item")
        .agg(collect_set("start").alias("starts"))
    )
    verified = _verify_candidates(
        materialize(candidates, "candidates"), passages, prepared
    )

    first_word = (col("offset") + col("start")).cast("long")
    ranking_key = struct("similarity", (-first_word).alias("earliness"), "width")
    matches = salted_join(
        doc_passages.select("id", "offset", "passage"), verified, ["passage"]
    )
    matches = matches.groupBy("id", "item_id").agg(F.max(ranking_key).alias("best"))
    return matches.select(
        col("id").alias(id_column),
        "item_id",
        (-col("best.earliness")).alias("first_word"),
        (col("best.width") + shingle_words - 2 - col("best.earliness")).alias(
            "last_word"
        ),
        "best.similarity",
    )


def _extract_words(text_column: str) -> Column:
    return regexp_extract_all(lower(text_column), lit(_WORD_PATTERN), 0).alias("words")


def _index_range(end: Column) -> Column:
    """Return the indices from 0 to `end` (exclusive), or null if the range is empty."""
    return when(end > 0, sequence(lit(0), end - 1))


def _shingle_count(shingle_words: int) -> Column:
    return F.size("words") - (shingle_words - 1)


def _shingle_at(position: Column, shingle_words: int) -> list[Column]:
    return [get("words", position + offset) for offset in range(shingle_words)]


def _explode_shingle_hashes(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode `words` into one row per shingle, with its `position` and `hash`."""
    exploded = df.withColumn(
        "position", explode(_index_range(_shingle_count(shingle_words)))
    )
    return exploded.withColumn(
        "hash", xxhash64(*_shingle_at(col("position"), shingle_words))
    ).drop("words")


def _build_shingles(shingle_words: int) -> Column:
    positions = _index_range(_shingle_count(shingle_words))
    return transform(
        positions,
        lambda position: concat_ws(" ", *_shingle_at(position, shingle_words)),
    )


def _prepare_benchmark(
    benchmark: DataFrame, shingle_words: int, threshold: Fraction, slot_bits: int
) -> _PreparedBenchmark:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "need at least one word per shingle, and a threshold above 0 and up to 1"
        )
    items = benchmark.select("item_id", _extract_words("text")).distinct()
    items = items.withColumns(
        {"item": xxhash64("item_id", "words"), "size": _shingle_count(shingle_words)}
    )
    items = materialize(items.filter(col("size") > 0), "items")
    # Safe to collect: there are at most sqrt(2 * total benchmark words) distinct sizes.
    sizes = sorted(size for (size,) in items.select("size").distinct().collect()) or [1]
    if 2 * sizes[-1] > simhash.MAX_FEATURES:
        raise ValueError(
            f"split benchmark items of more than {simhash.MAX_FEATURES // 2} words"
        )
    slot = shiftrightunsigned("hash", 64 - slot_bits)
    slots = (
        _explode_shingle_hashes(items, shingle_words)
        .select(slot.alias("slot"))
        .distinct()
    )
    return _PreparedBenchmark(
        items, sizes, broadcast(slots), slot, shingle_words, threshold
    )


def _find_candidate_passages(
    texts: DataFrame, prepared: _PreparedBenchmark
) -> DataFrame:
    """Return the `words` and start `offset` of each passage that may contain a matching window.

    Documents are split into tiles that overlap by the longest item's length, so every window fits in
    one tile and passage size is bounded. Identical passages share the same `passage` key.
    """
    max_size = prepared.sizes[-1]
    tail_length = prepared.shingle_words - 1
    stride = max(_MIN_TILE_SIZE, 2 * max_size)
    shingles = _explode_shingle_hashes(
        texts.select("id", _extract_words("text")), prepared.shingle_words
    )
    hits = shingles.join(prepared.slots, prepared.slot == col("slot"))
    earliest_start = greatest(col("position") - max_size + 1, lit(0))
    tiles = sequence(floor(earliest_start / stride), floor(col("position") / stride))
    hit_spans = (
        hits.select("id", "position", explode(tiles).alias("tile"))
        .groupBy("id", (col("tile") * stride).cast("int").alias("tile_start"))
        .agg(
            F.min("position").alias("first_hit"),
            F.max("position").alias("last_hit"),
            count("*").alias("hits"),
        )
        .filter(
            col("hits") * prepared.threshold.denominator
            >= prepared.sizes[0] * prepared.threshold.numerator
        )
    )
    hit_spans = materialize(hit_spans, "stretches")

    candidates = (
        Lookup(hit_spans.select("id").distinct(), "id")
        .join(texts)
        .select("id", _extract_words("text"))
    )
    tiled = candidates.withColumn(
        "tile_start", explode(sequence(lit(0), array_size("words"), lit(stride)))
    )
    tile_words = F.slice(
        "words", col("tile_start") + 1, stride + max_size - 1 + tail_length
    )
    tiled = tiled.select(
        "id",
        "tile_start",
        F.size("words").alias("n_words"),
        tile_words.alias("tile_words"),
    )
    # A matching window has at most this many shingles that are not in the benchmark.
    pad = int(max_size * (1 - prepared.threshold) / (1 + prepared.threshold))
    offset = greatest(col("first_hit") - pad, "tile_start")
    words = F.slice(
        "tile_words",
        offset - col("tile_start") + 1,
        col("last_hit") + pad + tail_length + 1 - offset,
    )
    passages = tiled.join(hit_spans, ["id", "tile_start"]).withColumns(
        {"offset": offset, "words": words}
    )
    is_whole = F.size("words") == col("n_words")
    passage_key = unhex(sha1(concat_ws(" ", is_whole.cast("string"), "words")))
    return passages.select(
        "id",
        "offset",
        "words",
        is_whole.alias("is_whole"),
        passage_key.alias("passage"),
    )


def _fingerprint_windows(
    passages: DataFrame, prepared: _PreparedBenchmark
) -> DataFrame:
    """Compute a `fingerprint` per window `start` and item `size`, skipping windows with too few benchmark hits."""
    shingles = _explode_shingle_hashes(passages, prepared.shingle_words)
    window = (
        Window.partitionBy("passage")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = array(
        *(F.sum(inc).over(window) for inc in simhash.counter_increments("hash")),
        count("slot").over(window),
    )
    ordered_sums = flatten(sort_array(collect_list(struct("position", "sums")))["sums"])
    prefix_sums = concat(array_repeat(lit(0), _NUM_SUMS), ordered_sums)
    passage_sums = (
        shingles.join(prepared.slots, prepared.slot == col("slot"), "left")
        .select("passage", "is_whole", "position", sums.alias("sums"))
        .groupBy("passage", "is_whole")
        .agg(prefix_sums.alias("sums"), count("*").cast("int").alias("length"))
    )

    def window_sum(index: int) -> Column:
        start_index = col("start") * _NUM_SUMS + index
        return get("sums", start_index + col("width") * _NUM_SUMS) - get(
            "sums", start_index
        )

    fingerprint = simhash.fingerprint(
        [window_sum(index) for index in range(simhash.COUNTERS)], col("width")
    )
    return (
        passage_sums.withColumn("size", explode(lit(prepared.sizes)))
        .withColumn(
            "width",
            when(col("is_whole"), least("size", "length")).otherwise(col("size")),
        )
        .filter(_meets_similarity_threshold(element_at("sums", -1), prepared.threshold))
        .withColumn("start", explode(_index_range(col("length") - col("width") + 1)))
        .filter(
            _meets_similarity_threshold(
                window_sum(simhash.COUNTERS), prepared.threshold
            )
        )
        .select(
            "passage",
            "size",
            "start",
            coalesce(fingerprint, lit(0)).alias("fingerprint"),
        )
    )


def _meets_similarity_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check the Jaccard threshold for a window of `width` shingles and an item of `size` that share `overlap`."""
    union = col("width") + col("size") - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


def _build_hamming_index(
    prepared: _PreparedBenchmark, radius: int, blocks: int
) -> DataFrame:
    value = simhash.fingerprint(
        [F.sum(inc) for inc in simhash.counter_increments("hash")], col("size")
    )
    items = (
        _explode_shingle_hashes(prepared.items, prepared.shingle_words)
        .groupBy("item", "size")
        .agg(value.alias("value"))
    )
    block_ids, masks = (
        expr(f"array{values}")
        for values in zip(*simhash.block_probe_masks(radius, blocks), strict=True)
    )
    keys = simhash.block_keys("value", col("size"), blocks).alias("keys")
    item_masks = items.select(
        "item",
        "value",
        keys,
        inline(arrays_zip(block_ids, masks)).alias("block", "mask"),
    )
    key = get("keys", "block").bitwiseXOR(col("mask"))
    return item_masks.select(
        key.alias("key"), "item", col("value").alias("item_fingerprint")
    )


def _verify_candidates(
    candidates: DataFrame, passages: DataFrame, prepared: _PreparedBenchmark
) -> DataFrame:
    """Compare shingles as strings and return the best candidate windows that meet the threshold."""

    def frequency(shingle: Column, array_column: str) -> Column:
        return F.size(array_column) - F.size(array_remove(array_column, shingle))

    def add_duplicate_overlap(acc: Column, shingle: Column) -> Column:
        return acc + least(frequency(shingle, "ours"), frequency(shingle, "theirs")) - 1

    shingles = _build_shingles(prepared.shingle_words)
    items = prepared.items.select(
        "item", "item_id", "size", sort_array(shingles).alias("theirs")
    )
    items = items.withColumn(
        "repeated",
        F.filter("theirs", lambda shingle, i: shingle == get("theirs", i + 1)),
    )
    windows = (
        salted_join(candidates, items, ["item"])
        .join(passages.select("passage", shingles.alias("shingles")), "passage")
        .withColumn("start", explode("starts"))
        .withColumn("ours", F.slice("shingles", col("start") + 1, "size"))
    )
    distinct_overlap = F.size(array_intersect("ours", "theirs"))
    overlap = aggregate(
        array_intersect("ours", "repeated"), distinct_overlap, add_duplicate_overlap
    )
    scored = windows.withColumns({"width": F.size("ours"), "overlap": overlap})
    best = scored.groupBy("passage", "item_id", "size", "width").agg(
        F.max("overlap").alias("overlap"),
        max_by("start", struct("overlap", -col("start"))).alias("start"),
    )
    similarity = col("overlap") / (col("width") + col("size") - col("overlap"))
    return best.filter(
        _meets_similarity_threshold(col("overlap"), prepared.threshold)
    ).withColumn("similarity", similarity)
