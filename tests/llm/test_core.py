import random
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from shopmirror.llm.bpe.tokenizer import BpeTokenizer
from shopmirror.llm.core.batches import row_key
from shopmirror.llm.core.fitting import most_frequent
from shopmirror.llm.core.ragged import Ragged
from shopmirror.llm.core.shards import with_corpus_counts
from shopmirror.llm.core.words import split_words
from shopmirror.llm.lm.scoring import LanguageModel
from shopmirror.llm.pages.url_filter import UrlModel
from shopmirror.llm.quality.classifier import QualityModel
from tests.llm.corpora import make_corpus, random_words, words_of

PIECES = st.sampled_from([*"a\x00é \n\x1c\xa0", "b" * 8, "c" * 63])


@settings(max_examples=200)
@given(st.lists(st.lists(PIECES).map("".join)))
def test_fingerprints_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["cut off", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts().tolist() == [len(words_of(text)) for text in texts]
    assert words.strings(np.arange(len(expected))).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_corpus_counts_handle_duplicate_texts_without_shard_skew(spark):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, 20, variety=5_000)) for _ in range(2_000)]
    texts += texts[:1] * 1_000

    def summarize_shard(shard, fingerprints, counts):
        sizes = np.full(len(shard), len(shard))
        totals = Ragged(counts, fingerprints.offsets).sums()
        return {"text": shard["text"], "size": sizes, "n": totals}

    df = make_corpus(spark, texts).select(row_key(), "text")
    schema = "text string, size long, n long"
    actual = with_corpus_counts(
        df, lambda t: split_words(t).shingles(1), summarize_shard, schema, 20_000
    )
    word_counts, actual = Counter(" ".join(texts).split()), actual.collect()
    assert len(actual) == 3_000 and max(row.size for row in actual) < 200
    assert all(
        row.n == sum(word_counts[word] for word in row.text.split()) for row in actual
    )


def test_most_frequent_does_not_split_ties(spark):
    counts = spark.range(1).select(F.explode(F.lit([9, 5, 5, 1])).alias("count"))
    assert [most_frequent(counts, limit).num_rows for limit in range(6)] == [
        0,
        1,
        1,
        3,
        4,
        4,
    ]


def test_models_unpickle_without_package_installed():
    pickled = cloudpickle.dumps([BpeTokenizer, LanguageModel, QualityModel, UrlModel])
    script = "import pickle, sys; sys.modules['shopmirror'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)
