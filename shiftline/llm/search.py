"""Exact top-k search by integer inner product over large query and vector sets.

Vectors are partitioned into shards and queries into blocks, both of bounded size, so nothing is
broadcast. Each task indexes one shard, runs one query block against it, and emits up to ``k``
rows per query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, size

from shiftline.llm.impact_index import ImpactIndex
from shiftline.llm.runtime import checkpoint_step, repartition_groups
from shiftline.llm.vectors import is_finite, to_padded_matrix
from shiftline.operators.ranking import top_k
from shiftline.sources.shipping import distribute_package

SCALE = 1024
SHARD_VALUES = 1 << 19
BLOCK_QUERIES = 2048

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def top_k_search(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    shard_values: int = SHARD_VALUES,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top ``k`` ``embeddings`` for each query as (query_id, rank, vec_id, score).

    Each component ``x`` is quantized to ``floor(scale * x)``, and the score is the inner product.
    Ties are broken by ascending id. With ``exclude_self``, rows with the query's own id are
    excluded from its results. Each shard holds about ``shard_values`` components.

    Rows with a null id, a null vector, or null or non-finite components are dropped, and the rest
    are deduplicated. Shorter vectors are zero-padded. Components and scores are clamped to the
    64-bit range. Other columns are ignored.
    """
    distribute_package(embeddings.sparkSession)
    valid_vectors, valid_queries = (
        _select_valid_vectors(df, id_col, vector_col) for df in (embeddings, queries)
    )
    n_values = (
        valid_vectors.agg(F.sum(greatest(size("vector"), lit(1)))).first()[0] or 0
    )
    n_shards = max(1, -(-n_values // shard_values))
    n_blocks = max(1, -(-valid_queries.count() // block_queries))
    replicated = _partition_and_replicate(
        valid_vectors, "shard", n_shards, "block", n_blocks
    ).withColumn("asks", lit(False))
    replicated = replicated.unionByName(
        _partition_and_replicate(
            valid_queries, "block", n_blocks, "shard", n_shards
        ).withColumn("asks", lit(True))
    )

    def search_shard(group: pa.Table) -> pa.Table:
        return _search_group(group, k, scale, exclude_self)

    hits = (
        repartition_groups(replicated, n_shards * n_blocks, "shard", "block")
        .groupBy("shard", "block")
        .applyInArrow(search_shard, _HITS_SCHEMA)
    )
    top_hits = top_k(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.selectExpr("query_id", "row_num AS rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(col(id_col).cast("bigint"), vector_col).toDF("id", "vector")
    return checkpoint_step(
        df.filter(col("id").isNotNull() & is_finite("vector")).distinct()
    )


def _partition_and_replicate(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each row into one of ``n_buckets`` buckets and replicate it ``n_replicas`` times."""
    return df.selectExpr(
        "*",
        f"int(pmod(xxhash64(id, vector), {n_buckets})) AS {bucket_col}",
        f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
    )


def _search_group(group: pa.Table, k: int, scale: int, exclude_self: bool) -> pa.Table:
    ids = group["id"].to_numpy()
    is_query = group["asks"].to_numpy()
    limit = 2.0**63 / scale
    vectors = np.floor(
        scale * to_padded_matrix(group["vector"]).astype(np.float64).clip(-limit, limit)
    )
    hits = [np.empty((3, 0), np.int64)]
    if is_query.any() and not is_query.all():
        index = ImpactIndex(ids[~is_query], vectors[~is_query])
        for query_id, query in zip(ids[is_query], vectors[is_query]):
            hit_ids, scores = index.search(query, k, query_id if exclude_self else None)
            hits.append([np.full(len(hit_ids), query_id), hit_ids, scores])
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])
