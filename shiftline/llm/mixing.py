"""Resample a corpus so that each source contributes a target share of the total word count.

All documents in a source have the same expected number of copies, which is usually fractional. The
cube method selects which to round up so that both the word and document counts of each source
match their targets. The flight phase runs on shards of bounded size. The few unresolved documents
from each shard are regrouped and processed again until one shard remains for the landing phase.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from shiftline.functions.numbers import zero_if_null
from shiftline.functions.windows import ordered_window, preceding_rows_window
from shiftline.llm import cube
from shiftline.llm.runtime import (
    attach,
    hint_shuffle_hash,
    checkpoint_step,
    temp_column_name,
)
from shiftline.llm.words import word_count
from shiftline.operators.stacking import union_all
from shiftline.sources.shipping import distribute_package

SHARD_DOCUMENTS = 4096

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 1,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Repeat or drop rows of ``docs``, unmodified, using :func:`plan_mix` on their word counts."""
    copies_col = temp_column_name()
    doc_sizes = docs.select(id_col, source_col, word_count(text_col)).toDF(
        "doc_id", "source", "size"
    )
    plan = plan_mix(doc_sizes, weights, total_share, max_repeats, seed=seed)
    plan = hint_shuffle_hash(
        plan.select("doc_id", "source", col("copies").alias(copies_col))
    )
    explode_copies = explode(array_repeat(lit(0), col(copies_col)))
    return (
        attach(docs, [id_col, source_col], plan)
        .withColumn(copies_col, explode_copies)
        .drop(copies_col)
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Compute (doc_id, source, size, source_size, target, copies) from (doc_id, source, size).

    The budget, ``total_share`` times the total size, is allocated to sources by weight. Each target
    is capped at ``max_repeats`` times the source's size, and the excess is redistributed.
    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence assigned
    round-robin to the sources in ascending order, nulls last.

    A source's word count deviates from its target by at most half its largest document, and usually
    by only a few words. Null sizes count as 0, and a source of size 0 gets no copies. Rows with the
    same source and id, including a null id, form one document with their summed size. Other columns
    are ignored. For given rows and ``seed``, the result is independent of order and partitioning.
    """
    if shard_documents < 4 * cube.LANDING_UNITS:
        raise ValueError(f"shards need at least {4 * cube.LANDING_UNITS} documents")
    distribute_package(doc_sizes.sparkSession)
    sampling_units = checkpoint_step(
        doc_sizes.groupBy("doc_id", "source").agg(
            zero_if_null(F.sum("size")).cast("bigint").alias("size"),
            count("*").alias("n_rows"),
        )
    )
    source_targets = checkpoint_step(
        _compute_source_targets(sampling_units, weights, total_share, max_repeats)
    )
    sampling_rate = least(
        zero_if_null(try_divide("target", "source_size")), lit(max_repeats)
    )
    pending_units = attach(sampling_units, ["source"], source_targets).withColumns(
        {
            "whole": floor(sampling_rate),
            "chance": sampling_rate - floor(sampling_rate),
            "lot": xxhash64("doc_id", "source", lit(seed)),
        }
    )

    def sample_shard(shard: pa.Table) -> pa.Table:
        return _run_shard_flight_phase(shard, shard_documents)

    resolved_dfs = []
    max_units = source_targets.agg(F.max("n_units")).first()[0] or 0
    while True:
        shard_id = pmod(
            xxhash64("lot", "n_units"), ceil(col("n_units") / shard_documents)
        )
        pending_units = pending_units.withColumn("shard", shard_id)
        updated_units = checkpoint_step(
            pending_units.groupBy("source", "shard").applyInArrow(
                sample_shard, pending_units.schema
            )
        )
        resolved_dfs.append(updated_units.filter("chance IN (0, 1)"))
        if max_units <= shard_documents:
            break
        max_units = cube.LANDING_UNITS * -(-max_units // shard_documents)
        pending_units = updated_units.filter("chance NOT IN (0, 1)").withColumn(
            "n_units", cube.LANDING_UNITS * ceil(col("n_units") / shard_documents)
        )
    return union_all(*resolved_dfs).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "int(whole + chance) AS copies",
    )


def _compute_source_targets(
    sampling_units: DataFrame, weights: Weights, total_share: float, max_repeats: int
) -> DataFrame:
    """Compute (source, n_units, source_size, target) using windows over one row per source.

    This is water-filling: sources reach their cap in ascending order of cap / weight. Assuming that
    only a given prefix is capped yields a candidate level, in words per unit weight, for the
    remaining sources. The true level is the maximum of these candidates.
    """
    global_partition = [lit(0)]
    preceding_window = preceding_rows_window(
        global_partition, [try_divide("most", "weight").asc_nulls_last(), "source"]
    )
    global_window = Window.partitionBy(*global_partition)
    remaining_window = preceding_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(global_window) * float(total_share)
    words_per_weight = try_divide(
        budget - zero_if_null(F.sum("most").over(preceding_window)),
        F.sum("weight").over(remaining_window),
    )
    target = least(
        "most", col("weight") * zero_if_null(F.max("level").over(global_window))
    )
    return (
        sampling_units.groupBy("source")
        .agg(count("*").alias("n_units"), F.sum("size").alias("source_size"))
        .withColumn("most", col("source_size") * float(max_repeats))
        .withColumn("weight", _weight_of_source(weights))
        .withColumn("level", words_per_weight)
        .select("source", "n_units", "source_size", target.alias("target"))
    )


def _weight_of_source(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        weight = when(lit(False), 0.0)
        for source, value in weights.items():
            weight = weight.when(col("source").eqNullSafe(source), float(value))
        return weight.otherwise(0.0)
    source_index = (
        row_number().over(ordered_window([lit(0)], [asc_nulls_last("source")])) - 1
    )
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def _run_shard_flight_phase(shard: pa.Table, shard_documents: int) -> pa.Table:
    shard = shard.sort_by([("lot", "ascending"), ("doc_id", "ascending")])
    n_units = shard["n_units"][0].as_py()
    rng = np.random.default_rng([shard["lot"][0].as_py() % (1 << 64), n_units])
    balancing_vars = np.column_stack([shard["size"], shard["n_rows"]]).astype(
        np.float64
    )
    probabilities = cube.run_flight_phase(
        shard["chance"].to_numpy(), balancing_vars, rng
    )
    if n_units <= shard_documents:
        probabilities = cube.run_landing_phase(probabilities, balancing_vars)
    return shard.set_column(
        shard.schema.get_field_index("chance"), "chance", pa.array(probabilities)
    )
