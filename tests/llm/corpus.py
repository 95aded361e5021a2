"""Small test corpora and pure-Python reference implementations for verifying the operators."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.tables import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE two",
    "\x00 \uffff",
    "😀 ÄÖ\u00a0語",
    "x" * 300,
]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], **extra_fields: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra columns given as ``name=type``."""
    return create_literal_df(
        spark, rows, {"doc_id": "bigint", "text": "string", **extra_fields}
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWER))


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], [generate_text(rng, 1)], [words[position], generate_text(rng, 1)]]
        )
    return " ".join(words)


def reference_connected_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple]
) -> dict[Node, Node]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: Node) -> Node:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
