import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest

from shopmirror.errors import ConfigurationError
from shopmirror.llm.bpe.prefixes import PrefixEncoder
from shopmirror.llm.bpe.tokenizer import BpeTokenizer
from shopmirror.llm.core.batches import text_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_pretokenizer_text,
    with_clashing_columns,
)
from tests.support import assert_rows


def merge_by_rank(merges, pretoken):
    tokens = [bytes([byte]) for byte in pretoken]
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(10))
def test_prefix_encoder_matches_merge_by_rank_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        pair = tuple(rng.choices(tokens, k=2))
        if b"".join(pair) not in tokens and len(b"".join(pair)) < 7:
            merges.append(pair)
            tokens.append(b"".join(pair))
    encoder = PrefixEncoder(merges)
    pretokens = [bytes(rng.choices(b"aab", k=rng.randrange(25))) for _ in range(400)]
    for pretoken, encoded in zip(
        pretokens, encoder.encode(text_bytes(pa.array(pretokens))), strict=True
    ):
        assert [encoder.spellings[token] for token in encoded] == merge_by_rank(
            merges, pretoken
        )


def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, tokenizer, standard_tokenizer
):
    rng = random.Random(1)
    code_points = [code for code in range(0, 0x33500, 7) if not 0xD800 <= code < 0xE000]
    texts = [
        random_pretokenizer_text(rng, rng.randrange(14)) for _ in range(5_000)
    ] + EDGE_CASE_TEXTS * 2
    texts += ["a".join(map(chr, code_points)), "ab" * 100_000, " " * 9_999]
    texts += ["<|endof", "text|>", "it'", "s"]
    texts += ["A text that is longer than one slice. " * 60_000, "after it"]
    documents = with_clashing_columns(make_corpus(spark, texts)).coalesce(1)
    encoded = documents.select("doc_id", tokenizer.encode().alias("ids"))
    actual = (
        encoded.withColumn("decoded", tokenizer.decode("ids"))
        .toArrow()
        .sort_by("doc_id")
    )
    texts = [text or "" for text in texts]
    expected = standard_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert actual["ids"].to_pylist() == [encoding.ids for encoding in expected]
    assert actual["decoded"].to_pylist() == texts


def test_decode_matches_reference_tokenizer_on_arbitrary_ids(
    spark, tokenizer, standard_tokenizer
):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(300), 50_256, 99_999], k=8) for _ in range(300)] + [
        []
    ]
    expected = [
        standard_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    id_lists += [None, [None, -1, 64]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    assert_rows(
        df.select(tokenizer.decode("ids")), [(text,) for text in [*expected, "", "a"]]
    )


def test_empty_corpus_returns_no_rows(spark, tokenizer):
    assert make_corpus(spark, []).select(tokenizer.encode()).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ConfigurationError, match="byte-level"):
        BpeTokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
