"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic texts that are empty, whitespace-only or full of unusual characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\tWORDS\n",
    "no break here \x00 nul\x1c \u0085",
    "ÉCOLE école 😀 𝔘𝔫𝔦 日本語のテキスト é ΟΔΥΣΣΕΥΣ",
    "x" * 3000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(n_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "ba ko ri ten ul mo sa the in or é".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], n_sources: int = 3
) -> DataFrame:
    """Create a multi-partition DataFrame of ``texts``, with IDs from 0 and rows in reverse order."""
    rows = [
        (i, text, "en", f"s{i % n_sources}", len(text or ""))
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows[::-1], DOCUMENTS_SCHEMA).coalesce(3)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
