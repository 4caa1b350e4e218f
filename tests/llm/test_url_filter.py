import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopmirror.llm.pages.markov import ESCAPE_COUNTS, fit_class_models
from shopmirror.llm.pages.url_filter import UrlModel, classify_urls
from shopmirror.llm.queries import URL_RULES
from tests.llm.corpora import make_corpus, with_clashing_columns
from tests.support import assert_rows


def make_pages(spark, urls):
    return with_clashing_columns(make_corpus(spark, urls).toDF("page_id", "url"))


def witten_bell(training_texts, text, order):
    def iter_ngrams(input_text):
        symbols = [None] * order + list(input_text.encode()) + [None]
        for end in range(order, len(symbols)):
            yield [tuple(symbols[end - n : end]) for n in range(order + 1)], symbols[
                end
            ]

    counts_by_context = defaultdict(Counter)
    for contexts, symbol in (
        ngram for example in training_texts for ngram in iter_ngrams(example)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1
    log_probs = []
    for contexts, symbol in iter_ngrams(text):
        prob = 1 / 257
        for counts in filter(None, map(counts_by_context.get, contexts)):
            escape = ESCAPE_COUNTS * len(counts)
            prob = (counts[symbol] + escape * prob) / (counts.total() + escape)
        log_probs.append(math.log(prob))
    return sum(log_probs) / len(log_probs)


def test_character_models_match_witten_bell_reference(spark):
    training_texts = [
        "a.example/en/1",
        "a.example/en/1",
        "b.example/de/ü",
        "",
        "aaaaaaaaaa",
    ]
    texts = [*training_texts, "c.example/en/12", "😀", "a" * 3_000]
    examples_df = make_corpus(spark, training_texts).withColumn(
        "accepted", F.col("doc_id") < 3
    )
    for model, class_texts in zip(
        fit_class_models(examples_df, 6, max_grams=10_000),
        (training_texts[:3], training_texts[3:]),
    ):
        expected = [witten_bell(class_texts, text, 6) for text in texts]
        assert model.mean_log_likelihood(pa.array(texts)) == pytest.approx(expected)


@pytest.mark.parametrize("bound", [{}, {"max_grams": 3_000}])
def test_classifies_held_out_urls_with_calibrated_probabilities(spark, bound):
    """The 10% label noise limits precision to 0.955."""
    rng = random.Random(1)
    topics = {
        True: ["news", "science", "recipes"],
        False: ["casino", "pills", "winbig"],
    }
    rows = []
    for page_id in range(6_000):
        accepted = rng.random() < 0.7
        site, page = rng.choices(topics[accepted ^ (rng.random() < 0.1)], k=2)
        rows.append(
            (page_id, f"{site}{rng.randrange(99)}.example/{page}/{page_id}", accepted)
        )
    examples_df = spark.createDataFrame(
        rows, "number int, url string, accepted boolean"
    )
    model = UrlModel.fit(examples_df.filter("number % 3 > 0"), **bound)
    acceptance = model.assess("url")["acceptance"]
    holdout_df = examples_df.filter("number % 3 = 0").withColumn("p", acceptance)
    calibration_df = holdout_df.groupBy(F.col("p") >= 0.5).agg(
        F.avg("p"), F.avg(F.col("accepted").cast("int"))
    )
    (_, predicted_low, observed_low), (_, predicted_high, observed_high) = sorted(
        calibration_df.collect()
    )
    assert observed_low < 0.25 and observed_high > 0.93
    assert (predicted_low, predicted_high) == pytest.approx(
        (observed_low, observed_high), abs=0.05
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("https://Shop.COM/a?b#c", "shop.com", "/a", "com/", "allow"),
        (
            "http://m.example.com/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.WWW.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("://net/fr/\n://x#/", "net", "/fr/\n://x", "net/fr/", "block"),
    ] * 2
    classified_df = classify_urls(
        make_pages(spark, [case[0] for case in cases]), URL_RULES
    )
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_urls_without_matching_rule_are_allowed(spark):
    cases = [
        (None, "", ""),
        ("example.com/en/", "", ""),
        ("http://example.com", "example.com", ""),
        ("http://É.com:80/?x", "É.com:80", "/"),
        ("http://a.net?/es/", "a.net", ""),
        ("http://a.org/" + "x" * 100_000, "a.org", "/" + "x" * 100_000),
    ]
    classified_df = classify_urls(
        make_pages(spark, [case[0] for case in cases]), URL_RULES
    )
    assert_rows(
        classified_df.drop("page_id"),
        [(*case[1:], None, "allow", 0.0, 0.5) for case in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages(spark, []), URL_RULES).count() == 0
