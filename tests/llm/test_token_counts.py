import random

import numpy as np

from shopmirror.llm.bpe.token_counts import apply_edits, count_tokens
from shopmirror.storage.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_pretokenizer_text,
    with_clashing_columns,
)
from tests.support import assert_rows

EDIT_SCHEMA = "doc_id long, start long, length long, replacement string"


def test_token_counts_stay_exact_across_edit_batches(
    spark, tokenizer, standard_tokenizer
):
    rng = random.Random(1)
    texts = [
        random_pretokenizer_text(rng, rng.randrange(600)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    counts_df = count_tokens(
        with_clashing_columns(make_corpus(spark, texts)), tokenizer
    )
    texts = [text or "" for text in texts]
    for _ in range(3):
        counts_before = [
            len(encoding) for encoding in standard_tokenizer.encode_batch(texts)
        ]
        edits = []
        for doc_id, text in enumerate(texts):
            end = len(text)
            for start in sorted({rng.randint(0, end) for _ in range(rng.randrange(6))})[
                ::-1
            ]:
                length = min(rng.choice([0, 1, 3, 500]), end - start)
                replacement = random_pretokenizer_text(
                    rng, rng.choice([0, 1, 2, 2, 300])
                )
                edits.append((doc_id, start, length, replacement))
                text, end = text[:start] + replacement + text[start + length :], start
            texts[doc_id] = text
        counts_df = materialize(
            apply_edits(counts_df, spark.createDataFrame(edits, EDIT_SCHEMA), tokenizer)
        )
        actual = counts_df.toArrow().sort_by("doc_id").to_pydict()
        assert actual["text"] == texts and actual["n_tokens_before"] == counts_before
        assert actual["n_tokens"] == [
            len(encoding) for encoding in standard_tokenizer.encode_batch(texts)
        ]
        for tree, text in zip(actual["tree"], texts):
            sums = np.reshape(tree, (-1, 2))
            assert sums[1, 0] == len(text)
            assert (sums[1 : len(sums) // 2] == sums[2::2] + sums[3::2]).all()


def test_edit_reencodes_only_nearby_text(spark, tokenizer):
    counts_df = count_tokens(
        make_corpus(spark, ["word " * 200_000, "left alone"]), tokenizer
    )
    edits = spark.createDataFrame([(0, 500_000, 0, "new ")], EDIT_SCHEMA)
    edited_df = apply_edits(counts_df, edits, tokenizer)
    changed, unchanged = edited_df.drop("text", "tree").sort("doc_id").collect()
    assert (
        changed.n_tokens == changed.n_tokens_before + 1
        and 0 < changed.reencoded_chars < 400
    )
    assert (unchanged.n_tokens, unchanged.reencoded_chars) == (2, 0)


def test_apply_edits_handles_edge_cases(spark, tokenizer):
    documents = make_corpus(
        spark, ["abcdef", "abcdef", None, "no id", "gone"], [1, 1, 2, None, 3]
    )
    edits = [
        (1, -2, 3, "<"),
        (1, 2, 2, None),
        (1, 3, 2, "+"),
        (1, 99, 5, ">"),
        (3, 0, 99, ""),
    ]
    edits += [(2, 0, None, "a"), (2, 0, None, "a")]
    edits += [(2, None, 1, "b"), (None, 0, 1, "c"), (9, 0, 0, "")]
    edits = with_clashing_columns(spark.createDataFrame(edits, EDIT_SCHEMA))
    edited_df = apply_edits(count_tokens(documents, tokenizer), edits, tokenizer)
    expected = [
        (1, "<b+f>", 5),
        (1, "<b+f>", 5),
        (2, "aa", 1),
        (None, "no id", 2),
        (3, "", 0),
    ]
    assert_rows(edited_df.select("doc_id", "text", "n_tokens"), expected)
    assert (
        apply_edits(
            count_tokens(documents.limit(0), tokenizer), edits, tokenizer
        ).count()
        == 0
    )
