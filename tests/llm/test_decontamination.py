import math
import random

import numpy as np
import pytest

from shopmirror.llm.leaks.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from shopmirror.llm.leaks.simhash import HammingIndex, SlidingSimHash
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_corpus,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_rows


def make_benchmark(spark, texts, ids=None):
    return with_clashing_columns(make_corpus(spark, texts, ids).toDF("item_id", "text"))


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(30)] * 2
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 14)) for n in range(3_000)
    ]
    queries = [rng.choice(indexed) ^ mask for mask in flip_masks]
    matches = HammingIndex(np.array(indexed, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    assert matches == {
        ((query ^ entry).bit_count(), i, j)
        for i, query in enumerate(queries)
        for j, entry in enumerate(indexed)
        if (query ^ entry).bit_count() <= radius
    }


@pytest.mark.parametrize("width", [1, 10, 255, 700])
def test_sliding_simhash_matches_bitwise_majority(width):
    hashes = np.random.default_rng(0).integers(0, 2**64, 1_500, np.uint64)
    hashes[100:900] = 2**64 - 1
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + width].sum(0) > width for start in range(1_501 - width)
    ]
    fingerprints = SlidingSimHash(hashes, width).of_width(width)
    assert (fingerprints == np.packbits(majority_bits).view(np.uint64)).all()


def test_finds_leaks_at_any_offset_across_benchmark_chunks(spark):
    rng = random.Random(1)
    items = [random_words(rng, size) for size in (5, 14, 14, 59, 400)]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        for prefix_len, suffix_len in ((0, 0), (0, 30), (30, 0), (8_190, 9_000)):
            expected.append((len(texts), item_id, prefix_len, 0, 1.0))
            padding = [
                " ".join(random_words(rng, count)) for count in (prefix_len, suffix_len)
            ]
            texts.append(
                padding[0] + " (" + ",\n".join(item).upper() + ") " + padding[1]
            )
        texts += [" ".join(item[: len(item) // 2]), " ".join(item[len(item) // 2 :])]
    benchmark = make_benchmark(spark, [" ".join(item) for item in items])
    config = LeakSearchConfig(portion_shingles=300)
    leaks = find_leaks(make_corpus(spark, texts).coalesce(1), benchmark, config)
    assert_rows(leaks, expected)


def test_edited_and_truncated_items_are_verified_by_weighted_similarity(spark):
    rng = random.Random(2)
    template, body, other_body = (random_words(rng, count) for count in (24, 280, 280))
    edited = template + body[:100] + ["changed"] + body[101:]
    texts = [
        " ".join(words)
        for words in (edited, template + body[:-3], template + body[::-1])
    ]
    benchmark = make_benchmark(
        spark, [" ".join(template + body), " ".join(template + other_body)]
    )
    flagged = (
        flag_contaminated(make_corpus(spark, texts), benchmark).sort("doc_id").collect()
    )
    total_weight = 280 + 20 / (1 + math.log(2))
    assert [row.contaminated for row in flagged] == [True, True, False]
    expected = [
        (total_weight - 5) / (total_weight + 5),
        (total_weight - 3) / total_weight,
        0,
    ]
    assert [row.similarity for row in flagged] == pytest.approx(expected)


def test_preserves_uncontaminated_rows_and_handles_empty_inputs(spark):
    item = "what is the longest river of the country"
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, f"Quiz: {item}?", item]
    documents = with_clashing_columns(make_corpus(spark, texts, [None] * len(texts)))
    benchmark = make_benchmark(
        spark, [item, item, None, "", "one"], [None, None, 1, 2, 3]
    )
    expected = [(None, text, *CLASHING_NAMES) for text in EDGE_CASE_TEXTS * 2]
    assert_rows(drop_contaminated(documents, benchmark), expected)
    assert drop_contaminated(documents, benchmark.limit(0)).count() == len(texts)
    assert flag_contaminated(documents.limit(0), benchmark).count() == 0
