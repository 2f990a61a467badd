"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "One",
    "ÄÖ É İ K ſ",
    "日本語のテキスト 🙂",
    "a\x00b\x1fc\u00a0d\u2003e\x85f",
    "x" * 3000,
]


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Build a documents DataFrame coalesced to three partitions. IDs start at 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING").coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant columns with the given names, plus one whose name requires quoting."""
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in (*names, "odd.name")))


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ri mo ne su ka li po ve da"
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}


def label_connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]
