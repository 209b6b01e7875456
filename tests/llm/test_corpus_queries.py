"""Tests for the corpus queries and pipeline on sample and empty datasets."""

import hashlib
import html
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from shiftline.llm import queries, recipe, sql
from shiftline.llm.pii_patterns import KINDS
from shiftline.llm.runtime import checkpoint_step
from tests.llm.corpus import words_of
from tests.llm.test_pii import reference_pii_spans

TABLES = ("documents", "labels", "pages", "embeddings")

COLUMNS = {
    queries.substring_dedup: "doc_id n_words n_removed kept_sha256:string",
    queries.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256:string spans:string",
    queries.embedding_near_dedup: "vec_id n_links component_id kept:boolean",
    queries.source_mix: "doc_id size source_size target:double taken source:string copies:int",
    queries.page_texts: "page_id url:string text:string n_chars",
    queries.token_file_index: "doc_id start n_tokens ids_crc32",
    queries.quality_scores: "doc_id held_out:boolean score:double predicted:int",
    queries.nearest_vectors: "query_id rank:int vec_id score",
    queries.packed_pieces: "doc_id piece:int start length ids_crc32 sequence_id offset",
    queries.simhash_near_dedup: "doc_id fingerprint:string component_id",
    corpus_pipeline.run: "doc_id piece:int start length ids_crc32 sequence_id offset ids:binary",
}


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, small_dir, tmp_path, query
):
    for table in TABLES:
        schema = pq.read_schema(Path(small_dir, f"{table}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    result_df = query(spark, str(tmp_path))
    assert (
        " ".join(map(":".join, result_df.dtypes)).replace(":bigint", "")
        == COLUMNS[query]
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, sql.DEDUPLICATED_WORDS),
        (queries.embedding_near_dedup, sql.COSINE_COMPONENTS),
        (queries.nearest_vectors, sql.HIGHEST_INNER_PRODUCTS),
    ],
    ids=["substrings", "embeddings", "search"],
)
def test_queries_match_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement).fetchall()
    assert sorted(map(tuple, query(spark, medium_dir).collect())) == sorted(expected)


def test_personal_data_reports_strict_spans_and_none_for_clean_documents(
    spark, medium_dir
):
    texts = read_column_by_id(medium_dir, "documents", "text")
    for row in queries.personal_data(spark, medium_dir).collect():
        spans = sorted(reference_pii_spans(texts[row.doc_id]), key=lambda span: span[1])
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [row[f"n_{k}"] for k in KINDS] == [
            [s[0] for s in spans].count(k) for k in KINDS
        ]
        assert set(serialized) <= set(row.spans.split(",")) and bool(
            serialized
        ) == bool(row.spans)


def test_page_texts_match_article_element_blocks(spark, medium_dir):
    pages = read_column_by_id(medium_dir, "pages", "html")
    for row in queries.page_texts(spark, medium_dir).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block))
            for block in article.split("<p>")
        )
        assert row.text == "\n".join(
            " ".join(block.split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)


def test_quality_model_is_accurate_without_held_out_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = read_column_by_id(medium_dir, "labels", "quality")
    scores = sorted(queries.quality_scores(spark, medium_dir).collect())
    correct = [
        r.predicted == labels[r.doc_id]
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0

    flipped_label = when(recipe.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    flipped_df = recipe.read_table(spark, medium_dir, "labels").withColumn(
        "quality", flipped_label
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        Path(medium_dir, "documents.parquet").resolve()
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scores


def test_each_pipeline_stage_applies_its_transformation(spark, medium_dir):
    docs_df = recipe.read_table(spark, medium_dir, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = checkpoint_step(stage(spark, docs_df, medium_dir))
        assert result_df.dtypes == docs_df.dtypes or name == "packing"
        docs_df, outputs[name] = result_df, result_df.collect()

    labels = read_column_by_id(medium_dir, "labels", "quality")
    label_counts = Counter(labels.get(row.doc_id) for row in outputs["quality"])
    assert label_counts[0] <= 2 and label_counts[1] >= 0.99 * sum(labels.values())
    assert (
        len({row.text for row in outputs["near_dedup"]})
        == len(outputs["near_dedup"])
        < label_counts.total()
    )
    assert any(reference_pii_spans(row.text) for row in outputs["near_dedup"])
    assert len(outputs["pii"]) == len(outputs["near_dedup"])
    assert not any(
        reference_pii_spans(row.text) or row.n_chars != len(row.text)
        for row in outputs["pii"]
    )
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in outputs[n]) for n in ("pii", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    packed_counts = Counter(row.doc_id for row in outputs["packing"] if row.piece == 0)
    assert packed_counts == Counter(row.doc_id for row in outputs["mixing"])


def test_stages_handle_nulls_duplicates_and_extra_columns(spark, small_dir):
    docs_df = recipe.read_table(spark, small_dir, "documents")
    cols_with_nulls = {
        c: when(col("doc_id") % 11 != i, col(c)) for i, c in enumerate(docs_df.columns)
    }
    extra_cols = dict.fromkeys(
        ["score", "fingerprint", "pii", "size", "length"], lit("mine")
    )
    docs_df = docs_df.union(docs_df).withColumns(cols_with_nulls | extra_cols)
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, small_dir)
        assert result_df.collect() and (
            result_df.dtypes == docs_df.dtypes or name == "packing"
        )
