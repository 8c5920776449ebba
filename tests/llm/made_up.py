"""Helpers for small test corpora. All words, addresses and numbers in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.session import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba be do fu ga hi ko lé mi no pu ra sö ti vu wa".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id key row n size score spans group first digest row_key copies cut x node rule part
    word marks shard depth count at codes point leaf tags""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "霧\u00a0😀\u2028é",
    "x" * 20_000,
]


def generate_text(rng: random.Random, n_words: int, words_per_line: int = 10**9) -> str:
    """Generate random words of one to four syllables, in lines of ``words_per_line`` words."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1) + "q"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``doc_id, text[, lang, source]`` rows, adding conflicting columns."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    df = create_local_df(
        spark, [(*row, len(row[1] or "")) for row in padded_rows], DOCUMENTS_SCHEMA
    )
    return with_conflicting_columns(df)


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``vec_id, embedding`` rows, adding conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns, to test for name collisions."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> tuple[bytes, ...]:
    """Split the text into UTF-8 encoded words, lowercasing only ASCII letters."""
    return tuple(word.encode().lower() for word in split_words(text))


def get_shingles(text: str | None, size: int) -> set[tuple]:
    """Return the distinct shingles of ``size`` words. A shorter, non-empty text is one shingle."""
    words = split_lowercase_words(text)
    return {words[i : i + size] for i in range(max(len(words) - size + 1, 1))} - {()}


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
