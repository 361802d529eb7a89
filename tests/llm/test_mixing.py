import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, exp, lit, pmod

from cardscope.llm import mixing, queries
from cardscope.llm.mixing import allocate_capped_shares, apply_mix_plan, plan_mix
from tests.llm.corpus import (
    collect_sorted_by_id,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, get_query_plan


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    assert allocate_capped_shares(Fraction(100), [5, 2, 1, 1], [10, 30, 100, 100]) == [
        10,
        30,
        30,
        30,
    ]
    assert allocate_capped_shares(Fraction(100), [1, 0, 1], [10, 50, 0]) == [10, 0, 0]


def test_query_meets_hand_computed_targets(spark, tmp_path):
    rng = random.Random(0)
    sizes = [int(rng.lognormvariate(4, 1)) + 1 for _ in range(150)]
    copies_by_source = {"a": 1, "B": 1, "é": 4, None: 2}
    input_rows = [
        ("w\t" * size, "xx", source)
        for source, copies in copies_by_source.items()
        for size in sizes * copies
    ]
    input_rows += [(None, None, "a"), (" \n", None, None)]
    data_dir = write_corpus(
        tmp_path,
        {"documents": [(doc_id, *row) for doc_id, row in enumerate(input_rows)]},
    )
    rows = collect_sorted_by_id(queries.source_mix(spark, data_dir))
    assert rows == collect_sorted_by_id(queries.source_mix(spark, data_dir))
    assert (
        all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        and rows[-1].size == rows[-2].size == 0
    )
    # Sources B, a, é and null have weights 5, 2, 1 and 5 and split a budget of 12 * sum(sizes).
    # All except é are capped at twice their size.
    for source, share in {"B": 2, "a": 2, "é": 4, None: 4}.items():
        source_rows = [row for row in rows if input_rows[row.doc_id][2] == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (copies_by_source[source] * sum(sizes), share * sum(sizes))
        }
        assert sum(row.taken for row in source_rows) == share * sum(sizes)


def test_sampling_approximates_fractional_targets_after_guaranteed_copies(spark):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source"
    )
    size = exp(pmod(F.hash("doc_id"), lit(800)) / 100)
    plan_df = plan_mix(docs, {"a": 2, "b": 1}, volume=0.7, size=size)
    assert get_query_plan(plan_df).count(") Exchange") == 0
    totals_df = plan_df.groupBy("document.source", "target").agg(
        F.sum(col("size") * col("copies")), collect_set("copies")
    )
    for source, target, sampled_size, copies in totals_df.collect():
        assert sampled_size == pytest.approx(target, rel=0.005)
        assert sorted(copies) == {"a": [1, 2], "b": [0, 1]}[source]


def test_sample_has_fixed_size_and_inclusion_probability_proportional_to_priority(
    spark,
):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a' AS source", "nullif(id % 4, 0) AS merit"
    )
    samples = []
    for seed in (1, 2):
        plan_df = plan_mix(
            docs, {"a": 1}, volume=0.3, size=lit(10), priority=col("merit"), seed=seed
        )
        samples.append(set(apply_mix_plan(plan_df).collect()))
        assert len(samples[-1]) == 6000
        assert Counter(row.merit for row in samples[-1]) == pytest.approx(
            {1: 1000, 2: 2000, 3: 3000}, abs=110
        )
    assert samples[0] != samples[1]


def test_mix_preserves_columns_and_drops_unweighted_sources(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "w " * 500_000, "x"),
        (2, None, "x"),
        (3, "a", "other"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", rows)
    )
    mixed_df = apply_mix_plan(plan_mix(docs, {"x": 1}, volume=5, max_copies=3))
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 6, None: 3, 2: 3}


def test_too_many_strata_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_STRATA", 5)
    with pytest.raises(ValueError, match="group the sources"):
        plan_mix(
            spark.range(6).selectExpr("id AS doc_id", "id AS source", "'a' AS text"), {}
        )
