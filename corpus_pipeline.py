"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes (spark, docs, sf_dir). All but the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shiftline.llm import recipe
from shiftline.llm.mixing import mix_sources
from shiftline.llm.packing import pack_pieces
from shiftline.llm.pii import redact_pii
from shiftline.llm.quality import drop_low_quality
from shiftline.llm.runtime import checkpoint_step, temp_column_name
from shiftline.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, recipe.train_quality_model(docs, sf_dir))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash Hamming distance <= 4)."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where the text changed."""
    original_col = temp_column_name()
    redacted = redact_pii(docs.withColumn(original_col, col("text")))
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(
        docs, recipe.SOURCE_WEIGHTS, recipe.TOTAL_SHARE, recipe.MAX_REPEATS
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of token ids, including repeats, a position in a training sequence."""
    packed = pack_pieces(recipe.build_token_pieces(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_near_copies),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs
