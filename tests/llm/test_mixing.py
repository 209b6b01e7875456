"""Tests for cube method balanced sampling and its use in source mixing."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from shiftline.llm import cube
from shiftline.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import create_documents_df

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def build_balance_matrix(sizes) -> np.ndarray:
    return np.column_stack([sizes, np.ones(len(sizes))]).astype(float)


@pytest.mark.parametrize(
    "sizes",
    [
        np.random.default_rng(0).lognormal(5, 1.3, 5000).round(),
        [7] * 300,
        [0] * 10,
        [10**9] + [5] * 200,
        [1, 2, 3],
        [4],
    ],
)
def test_flight_phase_preserves_totals_and_leaves_few_undecided_units(sizes):
    probs = np.full(len(sizes), 0.37)
    balance = build_balance_matrix(sizes)
    flight_probs = cube.run_flight_phase(probs, balance, np.random.default_rng(1))
    assert (
        len(cube.undecided_indices(flight_probs)) <= cube.LANDING_UNITS
        and 0 <= flight_probs.min() <= flight_probs.max() <= 1
    )
    assert flight_probs @ balance == pytest.approx(probs @ balance)
    selection = cube.run_landing_phase(flight_probs, balance)
    assert (
        set(selection) <= {0, 1}
        and abs((selection - probs) @ sizes) <= max(sizes) / 2 + 1e-6
    )


def test_flight_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(2)
    probs = rng.uniform(0.1, 0.9, 22)
    balance = build_balance_matrix(rng.integers(1, 900, 22))
    trials = [cube.run_flight_phase(probs, balance, rng) for _ in range(1500)]
    assert np.mean(trials, axis=0) == pytest.approx(probs, abs=0.05)


def test_caps_targets_and_redistributes_excess(spark):
    rows = [(1, "B", 10), (2, "a", 400), (3, "b", 90), (4, None, 500), (5, "é", None)]
    plan_df = plan_mix(spark.createDataFrame(rows, DOC_SIZE_SCHEMA), (3, 1, 2), 1.5, 2)
    assert {row.source: (row.source_size, row.target) for row in plan_df.collect()} == {
        "B": (10, 20),
        "a": (400, 650),
        "b": (90, 180),
        "é": (0, 0),
        None: (500, 650),
    }


@pytest.mark.parametrize("shard_documents", [100, 50_000])
def test_plan_is_deterministic_and_approximates_word_and_document_targets(
    spark, shard_documents
):
    sizes = np.random.default_rng(3).lognormal(5, 1, 3000).astype(int).tolist()
    rows = [
        (i, ["hot", "hot", "b", "c", None][i % 5], size) for i, size in enumerate(sizes)
    ]
    weights = {"hot": 1, "b": 1, "c": 0.7, None: 0.2}
    plan_df, reversed_plan_df = (
        plan_mix(
            spark.createDataFrame(input_rows, DOC_SIZE_SCHEMA),
            weights,
            1.0,
            2,
            0,
            shard_documents,
        )
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(plan_df.select("doc_id", "copies").collect()) == sorted(
        reversed_plan_df.select("doc_id", "copies").collect()
    )
    assert plan_df.count() == len(rows)
    totals_df = plan_df.groupBy("target", "source_size").agg(
        expr("sum(size * copies)"), F.sum("copies"), count("*")
    )
    for target, source_size, n_words, n_copies, n_docs in totals_df.collect():
        # Small shards need a wider tolerance because they cannot offset a very large document.
        assert n_words == pytest.approx(
            target, abs=20 if shard_documents > 100 else max(sizes) / 2
        )
        assert n_copies == pytest.approx(n_docs * target / source_size, abs=2)


def test_replicates_or_drops_rows_without_modifying_them(spark):
    docs_df = create_documents_df(
        spark, ["a b", "c d", None, "e f", "g h", ""]
    ).withColumn("copies", lit("x"))
    docs_df = docs_df.union(docs_df.filter("doc_id = 0"))
    docs_df = docs_df.withColumn("doc_id", expr("nullif(doc_id, 3)"))
    mixed_df = mix_sources(docs_df, {"s0": 1, "s2": 1}, total_share=5, max_repeats=2)
    expected = 2 * docs_df.filter("source = 's0'").collect()
    assert sorted(mixed_df.collect(), key=str) == sorted(expected, key=str)
