"""Mix sources to target weights using full copies plus Pareto order sampling for the remainder.

A source that must supply 1.4 times its word count contributes one guaranteed copy of every document,
plus a sample containing 0.4 of its words. The sample is stratified by length, so fixing the document
count per stratum also fixes the word count. Within a stratum, documents are ranked by random odds over
inclusion odds and the lowest are selected (Rosén, J. Stat. Plan. Inference 62, 1997).
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    regexp_count,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from cardscope.llm.tables import small_table
from cardscope.storage.scratch import materialize

Weights = Mapping[str | None, float]

# Planning collects one row per source and length class to the driver, and fails above this limit.
MAX_STRATA = 500_000
_CLASSES_PER_DOUBLING = 4
_LEAST_PRIORITY, _GREATEST_PRIORITY = 1e-9, 1e9
_STRATA_SCHEMA = """source string, length_class int, stratum int, source_size long, target double, certain int,
    quota long, scale double, bins long"""


def word_count(text_column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_column, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def cyclic_weights(*pattern: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a weight function that cycles `pattern` over the sources in code point order, nulls last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over a cap to shares with remaining capacity."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for idx in sorted(
        (idx for idx, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[idx] = min(Fraction(caps[idx]), total * weights[idx] / remaining_weight)
        total = total - shares[idx]
        remaining_weight = remaining_weight - weights[idx]
    return shares


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    volume: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    priority: Column | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each input row as a `document` struct with its `size`, `source_size`, source `target` and `copies`.

    A budget of `volume` times the corpus size is allocated to sources by weight, with each source
    capped at `max_copies` times its own size. `weights` is a mapping from source to weight (0 if
    missing), or a function that builds one from the sorted sources. `size` defaults to the word
    count. Sampling probability is proportional to `priority`, which defaults to sqrt(size).

    Null is treated as a regular source. Null or negative sizes count as 0, and those documents get
    only the guaranteed copies. Documents with a null or non-positive priority are sampled last.
    Random draws depend only on the seed and id, so reruns are deterministic and duplicate rows get
    the same result.
    """
    size = greatest(word_count() if size is None else size.cast("long"), lit(0))
    annotated_docs = docs.select(
        struct("*").alias("document"),
        xxhash64(lit(seed), id_column).alias("draw"),
        col(source_column).cast("string").alias("source"),
        size.alias("size"),
        *([] if priority is None else [priority.cast("double").alias("priority")]),
    )
    raw_priority = sqrt("size") if priority is None else nanvl("priority", lit(0.0))
    annotated_docs = annotated_docs.withColumns(
        {
            "priority": least(
                greatest(raw_priority, lit(_LEAST_PRIORITY)), lit(_GREATEST_PRIORITY)
            ),
            "length_class": coalesce(
                floor(log2("size") * _CLASSES_PER_DOUBLING), lit(-1)
            ).cast("int"),
        }
    )
    metadata = materialize(annotated_docs.drop("document"), "sizes")
    strata = _plan_strata(metadata, weights, Fraction(str(volume)), max_copies)
    cutoffs = broadcast(
        materialize(_find_rank_cutoffs(_add_sampling_rank(metadata, strata)), "cutoffs")
    )
    is_sampled = coalesce(col("rank") <= col("cutoff"), lit(False))
    copies = (col("certain") + is_sampled.cast("int")).alias("copies")
    ranked_docs = _add_sampling_rank(annotated_docs, strata).join(
        cutoffs, "stratum", "left"
    )
    return ranked_docs.select("document", "size", "source_size", "target", copies)


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Return the planned documents with their original columns, each repeated `copies` times."""
    return plan.select("document", explode(array_repeat(lit(0), "copies"))).select(
        "document.*"
    )


def _plan_strata(
    metadata: DataFrame, weights: Weights | Callable, volume: Fraction, max_copies: int
) -> DataFrame:
    stratum_stats = metadata.groupBy("source", "length_class").agg(
        count("*").alias("documents"),
        F.sum("size").alias("words"),
        # Sum as decimals so the result does not depend on row order.
        F.sum(col("priority").cast("decimal(28, 10)")).cast("double").alias("priority"),
        F.sum((col("priority") * col("size")).cast("decimal(38, 10)"))
        .cast("double")
        .alias("pull"),
    )
    rows = stratum_stats.limit(MAX_STRATA + 1).collect()
    if len(rows) > MAX_STRATA:
        raise ValueError(
            f"more than {MAX_STRATA} pairs of source and length class; group the sources first"
        )
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: -row["length_class"]):
        by_source[row["source"]].append(row)

    sources = sorted(by_source, key=lambda source: (source is None, source))
    weights = weights(sources) if callable(weights) else weights
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    sizes = [sum(row["words"] for row in by_source[source]) for source in sources]
    source_weights = [Fraction(weights.get(source, 0)) for source in sources]
    targets = allocate_capped_shares(
        volume * sum(sizes), source_weights, [max_copies * size for size in sizes]
    )

    strata = []
    for source, size, target in zip(sources, sizes, targets, strict=True):
        full_copies, remainder = divmod(target, size or 1)
        for row, quota in _allocate_sample_sizes(by_source[source], remainder):
            sample_params = (
                quota,
                quota / row["priority"],
                math.isqrt(row["documents"]),
            )
            strata.append(
                (
                    source,
                    row["length_class"],
                    len(strata),
                    size,
                    float(target),
                    full_copies,
                    *sample_params,
                )
            )
    return small_table(metadata.sparkSession, _STRATA_SCHEMA, strata)


def _allocate_sample_sizes(
    strata: list[Row], words: Fraction
) -> Iterator[tuple[Row, int]]:
    """Yield each stratum and its sample size, longest documents first, carrying rounding error to shorter strata."""
    shares = allocate_capped_shares(
        words,
        [Fraction(row["pull"]) for row in strata],
        [row["words"] for row in strata],
    )
    budget = 0.0
    for row, share in zip(strata, shares, strict=True):
        budget += share
        if not row["words"] or budget <= 0:
            yield row, 0
            continue
        expected_size = row["pull"] / row["priority"]
        quota = (
            row["documents"]
            if budget >= row["words"]
            else min(round(budget / expected_size), row["documents"])
        )
        budget -= row["words"] if quota == row["documents"] else quota * expected_size
        yield row, quota


def _add_sampling_rank(rows: DataFrame, strata: DataFrame) -> DataFrame:
    """Join each row to its stratum plan and add `rank`: Q / (1 + Q) for odds ratio Q, with `draw` as tiebreaker."""
    plans = strata.withColumnsRenamed(
        {"source": "its_source", "length_class": "its_class"}
    )
    join_cond = col("source").eqNullSafe(col("its_source")) & col(
        "length_class"
    ).eqNullSafe(col("its_class"))
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    inclusion_prob = least(col("scale") * col("priority"), lit(1.0))
    odds_numerator = uniform * (1 - inclusion_prob)
    odds_denominator = inclusion_prob * (1 - uniform)
    rank = struct(
        (odds_numerator / (odds_numerator + odds_denominator)).alias("ratio"), "draw"
    )
    return rows.join(plans, join_cond, "left").withColumn("rank", rank)


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the rank of the last sampled document in each stratum.

    A histogram of ranks locates the bin containing the cutoff, and only that bin is sorted. For a
    stratum of n documents, only about sqrt(n) rows are shuffled to a single task.
    """
    binned = ranked.filter(col("quota") > 0).withColumn(
        "bin", floor(col("rank.ratio") * col("bins"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("bin")
    ) - col("count")
    cutoff_bins = (
        binned.groupBy("stratum", "quota", "bin")
        .count()
        .select(
            "stratum", "bin", "count", (col("quota") - preceding_count).alias("missing")
        )
        .filter(col("missing").between(1, col("count")))
    )
    return (
        binned.join(broadcast(cutoff_bins), ["stratum", "bin"])
        .withColumn(
            "place", row_number().over(Window.partitionBy("stratum").orderBy("rank"))
        )
        .filter(col("place") == col("missing"))
        .select("stratum", col("rank").alias("cutoff"))
    )
