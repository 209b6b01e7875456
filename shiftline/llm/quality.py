"""Classify document quality using boosted trees trained on text statistics."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from shiftline.llm.boosting import BoostedTrees, fit_trees, sigmoid
from shiftline.llm.runtime import map_texts
from shiftline.llm.text_statistics import text_statistics

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> BoostedTrees:
    """Fit a binary classifier for ``label_col`` of ``labels`` using only the text of ``docs``.

    Samples at most ``max_training_rows`` labelled documents by id hash, so training is
    reproducible. Labels other than 0 or 1, including nulls, are ignored. Rows are deduplicated by
    id, and conflicting labels resolve to 0. With no labels, the model scores every text as 0.5.
    """
    texts = docs.select(id_col, text_col).toDF("id", "text")
    sampled_labels = (
        labels.select(id_col, col(label_col).cast("int"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_training_rows)
    )
    features = map_texts(
        docs.sparkSession, _extract_feature_lists, "array<float>", "text"
    )
    examples = (
        texts.join(broadcast(sampled_labels), "id")
        .select("id", "label", features.alias("features"))
        .groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    values = examples["features"].combine_chunks().flatten().to_numpy()
    return fit_trees(
        values.reshape(max(len(examples), 1), -1), examples["label"].to_numpy()
    )


def quality_score(
    spark: SparkSession, model: BoostedTrees, text: Column | str
) -> Column:
    """Return the probability that the full ``text`` is high quality. Null is scored as empty."""
    return map_texts(spark, partial(_score_batch, model), "double", text)


def score_quality(
    docs: DataFrame,
    model: BoostedTrees,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or replace the columns ``score`` and ``predicted`` (1 if score >= threshold, else 0)."""
    scored = docs.withColumn("score", quality_score(docs.sparkSession, model, text_col))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: BoostedTrees,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``threshold``, leaving the columns unchanged."""
    return docs.filter(quality_score(docs.sparkSession, model, text_col) >= threshold)


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(list(_extract_features(texts)), pa.list_(pa.float32()))


def _score_batch(model: BoostedTrees, texts: pa.Array) -> pa.Array:
    return pa.array(sigmoid(model.margins(_extract_features(texts))))
