"""Queries that run each operator over a full corpus table with its production settings.

A corpus has the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.llm.bpe.tokenizer import BpeTokenizer
from shopmirror.llm.jaccard.join import cluster_near_duplicates
from shopmirror.llm.leaks.decontamination import flag_contaminated
from shopmirror.llm.lm.scoring import LanguageModel
from shopmirror.llm.pages.extraction import extract_main_text
from shopmirror.llm.pages.url_filter import classify_urls
from shopmirror.llm.pages.url_rules import ALLOW, BLOCK, Rule
from shopmirror.llm.quality.classifier import QualityModel
from shopmirror.llm.substring_dedup import remove_duplicate_spans
from shopmirror.llm.top_k_search import quantize_vectors, top_k
from shopmirror.sources.tables import Source, open_tables

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def nearest_vectors(
    spark: SparkSession, source: Source, *, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbours of each vector whose id is a multiple of ``query_step``."""
    embeddings = open_tables(spark, source)["embeddings"]
    vectors = quantize_vectors(
        embeddings.select("vec_id", "embedding").toDF("id", "vector")
    )
    neighbours = top_k(
        vectors.filter(F.col("id") % query_step == 0), vectors, k, exclude_own_id=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page by URL, using a model trained on the rules if no rule matches."""
    return classify_urls(open_tables(spark, source)["pages"], URL_RULES)


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's log10 probability under a model trained on an 80% split."""
    documents = open_tables(spark, source)["documents"]
    held_out = _is_held_out(folds=5)
    model = LanguageModel.fit(documents.filter(~held_out))
    train_tokens = F.lit(model.vocabulary.total).cast("long").alias("train_tokens")
    scored = model.score(documents).withColumn("held_out", held_out)
    count_cols = ["n_tokens", "n_known", train_tokens]
    return scored.select("doc_id", "held_out", *count_cols, "base_score", "score")


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score document quality from 0 to 1 with a classifier trained on two thirds of the labels."""
    tables = open_tables(spark, source)
    held_out = _is_held_out(folds=3)
    documents = tables["documents"]
    model = QualityModel.fit(documents, tables["labels"].filter(~held_out))
    score = model.assess()["score"].alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def bpe_round_trip(
    spark: SparkSession, source: Source, *, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = BpeTokenizer.from_file(vocabulary)
    documents = open_tables(spark, source)["documents"]
    encoded = documents.select("doc_id", tokenizer.encode_and_decode().alias("coded"))
    serialized_ids = F.array_join(F.col("coded.ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each page's main text, stripping navigation, ads, comments and markup."""
    return extract_main_text(open_tables(spark, source)["pages"])


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over 5-word shingles.
    """
    return cluster_near_duplicates(open_tables(spark, source)["documents"])


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Count each document's words in duplicate 35-word windows and hash the remaining text."""
    deduplicated = remove_duplicate_spans(open_tables(spark, source)["documents"])
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    tables = open_tables(spark, source)
    return flag_contaminated(tables["documents"], tables["benchmark"])


def _is_held_out(folds: int) -> Column:
    """Return a predicate that selects one of ``folds`` folds as the holdout set.

    The split is reproducible across engines. Documents with a null id are never held out.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(1)
