"""Tests for email masking and text functions. All names and addresses are synthetic."""

import unicodedata

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopmirror.functions.custom import apply_to_column, search_key
from shopmirror.functions.email import email_domain, local_part, mask_email
from shopmirror.functions.text import count_literal, replace_literal
from shopmirror.plans.listings.customers import apply_text_function
from shopmirror.plans.listings.products import build_product_search_keys
from shopmirror.shop import Shop
from tests.support import assert_rows

MASKS = {
    "mabcdi@example.com": "m****i@example.com",
    "abc@x.example": "a*c@x.example",
    "a.b+c@x.example": "a***c@x.example",
    "joão@x.example": "j**o@x.example",
    "😀e\u0301😀@x.example": "😀**😀@x.example",
    "a\n\nb@x\n": "a**b@x\n",
    "abc@def@x.example": "a*c@def@x.example",
    "shop@shop.example": "s**p@shop.example",
    "ab@x.example": "**@x.example",
    "a@bar.example": "*@bar.example",
    "abc@": "a*c@",
    "nobody": None,
    "@x.example": None,
    "@a@x.example": None,
    "": None,
    None: None,
}


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def reference_search_key(text):
    if text is None:
        return None
    normalized = unicodedata.normalize("NFKD", text)
    return "".join(
        char for char in normalized if unicodedata.category(char) != "Mn"
    ).casefold()


def test_mask_email_returns_expected_values(spark):
    assert (
        dict(texts(spark, MASKS).select("text", mask_email(F.col("text"))).collect())
        == MASKS
    )


@given(st.lists(st.text("ab@* \n😀\u0301", max_size=8), min_size=40))
def test_mask_email_is_idempotent_and_preserves_length_and_domain(spark, addresses):
    text_col = F.col("text")
    mask_col = mask_email(text_col)
    cols = (
        text_col,
        mask_col,
        mask_email(mask_col),
        local_part(text_col),
        email_domain(text_col),
    )
    for address, masked, remasked, local, domain in (
        texts(spark, addresses).select(*cols).collect()
    ):
        assert remasked == masked
        if address.find("@") < 1:
            assert (masked, local, domain) == (None, None, None)
        else:
            assert (local, "@", domain) == address.partition("@")
            assert len(masked) == len(address) and masked.endswith(f"@{domain}")
            assert set(masked[1 : len(local) - 1]) <= {"*"}


def test_replace_literal_replaces_non_overlapping_matches_in_single_pass(spark):
    text_col = F.col("text")
    result = texts(spark, ["a.a.a", "axa", None]).select(
        replace_literal(text_col, "a.a", "$1a.a"), count_literal(text_col, "a.a")
    )
    assert_rows(result, [("$1a.a.a", 1), ("axa", 0), (None, 0)])


def test_replace_literal_rejects_empty_search_string(spark):
    with pytest.raises(ValueError, match="empty"):
        replace_literal(F.col("text"), "", "x")


@pytest.mark.parametrize(
    ("text", "key"),
    [("É", "e"), ("E\u0301", "e"), ("Straße ", "strasse "), ("ﬁ①", "fi1"), ("", "")],
)
def test_search_key_normalizes_unicode_and_case(text, key):
    assert search_key(text) == key


def test_apply_to_column_passes_full_strings_and_skips_nulls(spark):
    df = texts(spark, ["ab" * 20_000, "", None]).toDF("odd.name")
    result = apply_to_column(df, lambda text: str(len(text)), "odd.name", "size")
    assert_rows(result.select("size"), [("40000",), ("0",), (None,)])


@pytest.mark.parametrize("shop", ["sample_shop", "odd_shop", "empty_shop"])
def test_search_key_jobs_match_python_reference(spark, request, shop):
    folder = request.getfixturevalue(shop)
    tables = Shop(spark, folder)
    customers = tables.customers.select("customer_number", "customer_name").collect()
    assert_rows(
        apply_text_function(spark, folder),
        [(*row, reference_search_key(row[1])) for row in customers],
    )
    products = tables.products.select("product_code", "product_description").collect()
    assert_rows(
        build_product_search_keys(spark, folder),
        [(code, reference_search_key(text)) for code, text in products],
    )
