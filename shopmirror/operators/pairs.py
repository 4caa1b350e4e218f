"""Find the exact top-k item pairs in baskets without enumerating every pair.

A pair is never more frequent than its rarer item. The first pass therefore counts pairs among a
fixed number of top items and uses the k-th pair's count as a support threshold. Usually no other
item reaches it and the result is final. Otherwise a second pass includes every item that does,
handling very large baskets separately to keep their cost roughly linear in their size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.operators.ranking import desc_with_tiebreakers, top_rows
from shopmirror.operators.skew import null_safe_join, get_shuffle_partitions
from shopmirror.storage.workspace import materialize

_PAIR = ["first", "second"]
_MAX_SKIPPED = 1000
_MAX_SALTS = 256


@dataclass(frozen=True)
class _Bar:
    """The support threshold for a pair. On a tie, its first item must not exceed ``first``."""

    count: int = 1
    first: object = None

    def raised_by(self, ranked_pairs: DataFrame, limit: int) -> "_Bar":
        """Return the threshold tightened by ``ranked_pairs``, whose counts are lower bounds."""
        kth_pair = ranked_pairs.filter(F.col("position") == limit).first()
        if kth_pair is None or kth_pair["count"] < self.count:
            return self
        return _Bar(kth_pair["count"], kth_pair["first"])


def top_pairs(
    items: DataFrame,
    baskets: DataFrame,
    limit: int,
    *,
    leaders: int = 1024,
    small_basket: int = 256,
) -> DataFrame:
    """Return the top ``limit`` pairs as ``first``, ``second``, basket ``count`` and ``position``.

    ``items`` has the columns ``basket`` and ``item`` and may contain duplicates. Only baskets in
    ``baskets`` are counted. Ties are broken by ascending item. ``leaders`` and ``small_basket``
    cap how many items a task pairs per basket; they affect performance but never the result.
    """
    items = items.select("basket", "item").dropna()
    item_counts = items.groupBy("item").agg(F.count("*").alias("rows"))
    ranking = materialize(
        top_rows(item_counts, desc_with_tiebreakers("rows", "item"), leaders + 1)
    )
    is_top_item = F.col("position") <= leaders
    # Safe to broadcast: at most ``leaders`` rows, regardless of the number of items.
    top_items = items.join(
        F.broadcast(ranking.filter(is_top_item)), "item", "left_semi"
    )
    ranked_pairs = _rank_pairs(_count_pairs(top_items, baskets), limit)
    first_excluded = ranking.filter(~is_top_item).first()
    if first_excluded is None:
        return ranked_pairs

    ranked_pairs = materialize(ranked_pairs)
    threshold = _Bar().raised_by(ranked_pairs, limit)
    if first_excluded["rows"] < threshold.count:
        return ranked_pairs

    frequent_items = item_counts.filter(F.col("rows") >= threshold.count).select("item")
    candidates = null_safe_join(items, frequent_items, ["item"], "left_semi").distinct()
    candidates = materialize(candidates.join(baskets, "basket", "left_semi"))
    return _rank_pairs(
        _count_candidate_pairs(candidates, limit, threshold, small_basket), limit
    )


def _rank_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    return top_rows(pairs, desc_with_tiebreakers("count", *_PAIR), limit)


def _count_pairs(items: DataFrame, baskets: DataFrame | None = None) -> DataFrame:
    """Enumerate and count all pairs. The caller must bound the distinct items per basket."""
    itemsets = items.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    if baskets is not None:
        itemsets = itemsets.join(baskets, "basket", "left_semi")
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return (
        itemsets.select("items", F.posexplode("items").alias("index", "first"))
        .select("first", F.explode(later_items).alias("second"))
        .groupBy(_PAIR)
        .count()
    )


def _count_candidate_pairs(
    items: DataFrame, limit: int, bar: _Bar, small_basket: int
) -> DataFrame:
    """Return exact counts for all pairs that may reach the support threshold ``bar``.

    In large baskets, only candidate pairs are counted.
    """
    sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(sizes.filter(F.col("size") > small_basket))
    small_basket_counts = _count_pairs(items.join(large_baskets, "basket", "left_anti"))
    if large_baskets.isEmpty():
        return small_basket_counts

    small_basket_counts = materialize(small_basket_counts)
    bar = bar.raised_by(_rank_pairs(small_basket_counts, limit), limit)
    large_basket_items = materialize(items.join(large_baskets, "basket", "left_semi"))
    # An item's large-basket count is an upper bound on what those baskets add to any of its pairs.
    max_gains = materialize(
        large_basket_items.groupBy("item").agg(F.count("*").alias("gain"))
    )
    small_candidates = (
        small_basket_counts.join(max_gains.toDF("first", "first_gain"), "first", "left")
        .join(max_gains.toDF("second", "second_gain"), "second", "left")
        .fillna(0, ["first_gain", "second_gain"])
        .filter(F.col("count") + F.least("first_gain", "second_gain") >= bar.count)
        .select(*_PAIR, "count")
    )
    # A pair that occurs in n baskets is still found after skipping the n - 1 largest.
    num_skipped = min(bar.count - 1, _MAX_SKIPPED)
    skipped = large_baskets.orderBy(desc_with_tiebreakers("size", "basket")).limit(
        num_skipped
    )
    search_items = large_basket_items.join(skipped, "basket", "left_anti").join(
        max_gains, "item"
    )
    large_candidates = _pairs_of_large_baskets(search_items, bar).withColumn(
        "count", F.lit(0)
    )
    candidates = materialize(_add_counts(small_candidates, large_candidates))
    large_basket_counts = (
        candidates.join(large_basket_items.toDF("basket", "first"), "first")
        .join(large_basket_items.toDF("basket", "second"), ["basket", "second"])
        .select(*_PAIR, F.lit(1).alias("count"))
    )
    return _add_counts(candidates, large_basket_counts)


def _pairs_of_large_baskets(items: DataFrame, bar: _Bar) -> DataFrame:
    """Use a salted self-join to find pairs that may reach the threshold in large baskets alone."""
    eligible = items.filter(F.col("gain") >= bar.count)
    first_items = eligible
    if bar.first is not None:
        first_items = eligible.filter(
            (F.col("gain") > bar.count) | (F.col("item") <= bar.first)
        )
    num_salts = min(get_shuffle_partitions(items), _MAX_SALTS)
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    firsts = first_items.select(
        "basket", F.col("item").alias("first"), all_salts.alias("salt")
    )
    seconds = eligible.select(
        "basket",
        F.col("item").alias("second"),
        F.pmod(F.hash("item"), num_salts).alias("salt"),
    ).repartition(num_salts, "basket", "salt")
    pairs = seconds.join(firsts, ["basket", "salt"]).filter(
        F.col("first") < F.col("second")
    )
    return pairs.select(_PAIR)


def _add_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right).groupBy(_PAIR).agg(F.sum("count").alias("count"))
