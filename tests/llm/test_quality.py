"""Tests for boosted trees, text statistics and the quality classifier."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shiftline.llm.boosting import fit_trees
from shiftline.llm.quality import drop_low_quality, fit_quality_model, score_quality
from shiftline.llm.text_statistics import text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 0] > 0.3) != (features[:, 2] > -0.5)
    model = fit_trees(features[:3000], labels[:3000], feature_share=0.75)
    assert np.mean((model.margins(features[3000:]) > 0) == labels[3000:]) > 0.97
    for row in features[:20]:
        margin = model.base
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaf[node - len(feature)]
        assert model.margins(row[None])[0] == pytest.approx(margin)


def test_statistics_match_hand_computed_values():
    actual = {
        name: x[0]
        for name, x in text_statistics(pa.array(["go go GO\ngo go GO"])).items()
    }
    expected = {
        "n_bytes": 17,
        "n_words": 6,
        "upper_share": 4 / 17,
        "space_share": 4 / 17,
        "mean_word_length": 2,
        "stutters": 2 / 6,
        "repeated_1_grams": 4 / 6,
        "commonest_1_gram": 3 / 6,
        "repeated_2_grams": 2 / 5,
        "repeated_4_grams": 0,
        "repeated_lines": 1 / 2,
        "words_per_line": 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, "one", "one one\n", generate_prose(300, 0), None]
    batch_stats = np.column_stack(list(text_statistics(pa.array(texts)).values()))
    for text, row in zip(texts, batch_stats):
        single_stats = np.concatenate(
            list(text_statistics(pa.array([text], pa.string())).values())
        )
        assert single_stats == pytest.approx(row)
    assert np.isfinite(batch_stats).all() and not batch_stats[:2].any()


def test_model_trained_on_bounded_sample_drops_low_quality_documents(spark):
    # Every third text has synthetic noise added to make it low quality.
    texts = [
        generate_prose(80, i) if i % 3 else generate_prose(80, i).replace(" ", " ### ")
        for i in range(300)
    ]
    docs_df = create_documents_df(spark, [*texts, None]).withColumn(
        "score", lit("mine")
    )
    labels = [(i, int(i % 3 > 0)) for i in range(200)] + [
        (200, None),
        (None, 1),
        (5000, 0),
    ]
    model = fit_quality_model(
        docs_df.union(docs_df), spark.createDataFrame(labels * 2, LABELS_SCHEMA), 120
    )
    filtered_df = drop_low_quality(docs_df.filter("doc_id < 300"), model)
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.filter("doc_id % 3 > 0").collect()
    )
    assert score_quality(docs_df, model).filter("score BETWEEN 0 AND 1").count() == 301


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    )
    assert {(row.score, row.predicted) for row in scored_df.collect()} == {(0.5, 1)}
