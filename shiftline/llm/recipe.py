"""Settings and helpers for the standard training corpus, shared by the queries and pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shiftline.llm.boosting import BoostedTrees
from shiftline.llm.packing import tokenize_into_pieces
from shiftline.llm.quality import fit_quality_model
from shiftline.llm.tokenizing import resolve_tokenizer_path
from shiftline.sources.datasets import dataset_path

SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2

FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from a data directory."""
    return spark.read.parquet(dataset_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out test split, about a third of all documents."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_model(docs: DataFrame, data_dir: str) -> BoostedTrees:
    """Train a quality model on the labels in ``data_dir``, excluding the held-out split."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def build_token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into pieces for sequence packing, each with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))
