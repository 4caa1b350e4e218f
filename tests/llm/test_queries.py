"""Integration tests for the full-table queries and the pipeline on the sample corpus."""

import html
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopmirror.catalog import get_equivalent_sql
from shopmirror.llm import queries
from shopmirror.storage.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_matches_sql


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_shop):
    return read_column_by_id(sample_shop, "documents", "text")


@pytest.mark.parametrize(
    "query",
    [queries.nearest_vectors, queries.near_duplicate_groups, queries.repeated_passages],
)
def test_query_matches_equivalent_sql(spark, sample_shop, query):
    assert_matches_sql(
        query(spark, sample_shop), get_equivalent_sql(query), sample_shop
    )


def test_url_model_agrees_with_rules(spark, sample_shop):
    rows = queries.url_verdicts(spark, sample_shop).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        read_column_by_id(sample_shop, "pages", "url")
    )
    matches_rule = [
        (row.acceptance >= 0.5) == (row.verdict == "allow") for row in rows if row.rule
    ]
    assert sum(matches_rule) >= 0.95 * len(matches_rule)
    assert {row.verdict for row in rows if not row.rule} == {"allow", "block"}


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_shop, texts
):
    rows = queries.language_model_scores(spark, sample_shop).collect()
    assert {row.doc_id: (row.held_out, row.n_tokens) for row in rows} == {
        doc_id: (crc32(str(doc_id).encode()) % 5 == 1, len(words_of(text)) + 1)
        for doc_id, text in texts.items()
    }
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out) / sum(
        row.n_tokens for row in held_out
    )
    assert 10**gain > 1.5


def test_quality_model_is_accurate_on_held_out_documents(spark, sample_shop, texts):
    labels = read_column_by_id(sample_shop, "labels", "quality")
    rows = queries.quality_scores(spark, sample_shop).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    correct = [row.predicted == labels[row.doc_id] for row in held_out]
    assert len(correct) > 100 and sum(correct) >= 0.99 * len(correct)


def test_bpe_digests_match_reference_tokenizer(
    spark, sample_shop, texts, standard_tokenizer
):
    def build_expected_row(text):
        ids = standard_tokenizer.encode(text, add_special_tokens=False).ids
        return len(ids), *(
            sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text)
        )

    rows = queries.bpe_round_trip(spark, sample_shop).collect()
    assert {row[0]: row[1:] for row in rows} == {
        doc_id: build_expected_row(text) for doc_id, text in texts.items()
    }


def test_extracts_article_text_from_every_page(spark, sample_shop):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    actual = {
        row.page_id: row.text
        for row in queries.page_texts(spark, sample_shop).collect()
    }
    assert actual == {
        page_id: extract_article(page)
        for page_id, page in read_column_by_id(sample_shop, "pages", "html").items()
    }


def test_document_is_flagged_iff_it_contains_a_benchmark_item(
    spark, sample_shop, texts
):
    items = [
        " ".join(item.split())
        for item in read_column_by_id(sample_shop, "benchmark", "text").values()
    ]
    normalized = {doc_id: " ".join(text.split()) for doc_id, text in texts.items()}
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized.items()
    }
    rows = queries.benchmark_contamination(spark, sample_shop).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.contaminated for row in rows} == expected
    )


def test_pipeline_output_is_filtered_deduplicated_and_decontaminated(
    spark, sample_shop, texts, standard_tokenizer
):
    rows = corpus_pipeline.run(spark, sample_shop).collect()
    output_texts = {
        row.doc_id: standard_tokenizer.decode(row.token_ids) for row in rows
    }
    labels = read_column_by_id(sample_shop, "labels", "quality")
    assert all(row.restores_text for row in rows)
    assert len(output_texts) == len(rows) and all(
        labels.get(doc_id, 1) for doc_id in output_texts
    )
    assert sum(
        text == texts[doc_id] for doc_id, text in output_texts.items()
    ) > 0.5 * len(texts)
    assert len({texts[doc_id] for doc_id in output_texts}) == len(output_texts)
    items = read_column_by_id(sample_shop, "benchmark", "text").values()
    assert not any(item in text for item in items for text in output_texts.values())
    lines = (line for text in output_texts.values() for line in text.split("\n"))
    assert (
        max(Counter(line for line in lines if len(words_of(line)) >= 35).values()) == 1
    )


@pytest.mark.parametrize("odd_texts", [EDGE_CASE_TEXTS * 2, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_and_empty_input(spark, sample_shop, odd_texts):
    documents = make_corpus(
        spark, odd_texts, [(None, 1, 2)[n % 3] for n in range(len(odd_texts))]
    )
    documents = with_clashing_columns(
        documents.withColumn("n_chars", F.lit(None).cast("long"))
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        assert (
            materialize(stage(spark, documents, sample_shop)).dtypes == documents.dtypes
        )
    assert len(encode(spark, documents, sample_shop).collect()) == len(odd_texts)
