"""Convert raw documents to training token ids: filter, deduplicate, decontaminate and encode.

``sf_dir`` is a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``.
Every stage except the last preserves its input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.llm.bpe.tokenizer import BpeTokenizer
from shopmirror.llm.jaccard.join import drop_near_duplicates
from shopmirror.llm.leaks.decontamination import drop_contaminated
from shopmirror.llm.quality.classifier import QualityModel
from shopmirror.llm.substring_dedup import deduplicate_substrings
from shopmirror.sources.tables import open_tables
from shopmirror.storage.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled corpus, then drop rejected and wordless documents."""
    tables = open_tables(spark, sf_dir)
    return QualityModel.fit(tables["documents"], tables["labels"]).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of 35 or more words and recompute ``n_chars`` if present.

    Documents left with no words are dropped. Null and empty texts pass through unchanged.
    """
    deduplicated = deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, open_tables(spark, sf_dir)["benchmark"])


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``restores_text``.

    ``restores_text`` is true if decoding reproduces the text. Null and empty texts have no ids.
    """
    round_trip = BpeTokenizer.from_file().encode_and_decode().alias("coded")
    return docs.select("doc_id", "text", round_trip).select(
        "doc_id",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias(
            "restores_text"
        ),
    )


STAGES = [
    ("quality_filter", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing the output of each stage."""
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        docs = workspace.table(
            first_stage(spark, open_tables(spark, sf_dir)["documents"], sf_dir)
        )
        for stage in remaining_stages:
            docs = workspace.advance(docs, stage(spark, docs, sf_dir))
        return workspace.keep(docs)
