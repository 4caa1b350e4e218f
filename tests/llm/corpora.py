"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "É é nbsp  em \x00nul \x1cfs 😀 日本語のテキスト",
    "\n\nleading and trailing\n\n",
    "x" * 5_000,
    "again " * 300,
]

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = [
    "row",
    "row_key",
    "shard",
    "score",
    "node",
    "size",
    "cut",
    "count",
    "a.b `c`",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def random_words(rng: random.Random, count: int, variety: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(variety)}" for _ in range(count)]


def make_corpus(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, unless ``ids`` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def random_pretokenizer_text(rng: random.Random, num_fragments: int) -> str:
    """Generate random text from fragments that affect pre-token boundaries."""
    fragments = [
        *"   \n\t\xa0\x1c\x85''sdlrev1é日😀!<|>\u0558\u0301",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    return "".join(rng.choices(fragments, k=num_fragments))
