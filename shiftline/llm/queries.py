"""Queries that run each corpus operator on a full dataset from a data directory.

Long outputs are replaced with per-row digests to make runs and implementations easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lower,
    lpad,
    sha2,
    transform,
)

from shiftline.llm import recipe
from shiftline.llm.embedding_dedup import find_embedding_duplicates
from shiftline.llm.html_text import extract_main_text
from shiftline.llm.mixing import plan_mix
from shiftline.llm.packing import pack_pieces
from shiftline.llm.pii import find_pii
from shiftline.llm.pii_patterns import KINDS
from shiftline.llm.quality import score_quality
from shiftline.llm.recipe import read_table
from shiftline.llm.search import top_k_search
from shiftline.llm.simhash import find_simhash_duplicates
from shiftline.llm.substrings import remove_repeated_passages
from shiftline.llm.token_files import read_token_files, write_token_files
from shiftline.llm.tokenizing import resolve_tokenizer_path
from shiftline.llm.words import normalize_whitespace, word_count
from shiftline.sources.scratch import scratch_path


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of strict PII matches, plus all detected spans, per document."""
    findings = find_pii(read_table(spark, data_dir, "documents"))
    findings = findings.withColumn("strict", expr("filter(pii, f -> f.strict)"))
    count_exprs = [
        f"bigint(size(filter(strict, f -> f.kind = '{k}'))) AS n_{k}" for k in KINDS
    ]
    return findings.select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(_format_findings(col("strict")), 256).alias("base_sha256"),
        _format_findings(col("pii")).alias("spans"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.9), connected component and keep flag."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = plan_mix(
        doc_sizes, recipe.SOURCE_WEIGHTS, recipe.TOTAL_SHARE, recipe.MAX_REPEATS
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back their offsets, lengths and checksums."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = scratch_path(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(recipe.FILE_TOKENIZER),
        recipe.FILE_END_ID,
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, recipe.train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every hundredth vector id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k_search(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each one's sequence and offset."""
    return pack_pieces(
        recipe.build_token_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component (Hamming distance <= 4)."""
    components = find_simhash_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def _format_findings(findings: Column) -> Column:
    spans = transform(
        findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
    )
    return array_join(spans, ",")
