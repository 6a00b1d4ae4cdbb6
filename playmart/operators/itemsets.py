"""Exact frequent itemset mining for data with many duplicate baskets.

MLlib's FP-growth does not support weights and scans every basket several times. This module merges
identical baskets into weighted rows in a single pass and mines only those rows.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.combine import union_all
from playmart.operators.lookup import lookup_join
from playmart.sources.scratch import snapshot


def frequent_itemsets(
    baskets: DataFrame, min_support: float, max_enumerated_rows: int = 1_000_000
) -> DataFrame:
    """Return every itemset contained in at least ``min_support`` of the non-empty baskets.

    Each input row has an array of distinct ``items`` and the number of ``baskets`` it represents.
    The result has the sorted ``items``, the count of ``baskets`` containing them and ``support``.

    Each iteration extends itemsets by one item and prunes infrequent ones. An intermediate row
    holds an itemset, a suffix of remaining basket items (``later``) and a basket count. Once the
    remaining extensions total at most ``max_enumerated_rows``, one final step enumerates them all.
    """
    sorted_baskets = baskets.select(F.sort_array("items").alias("later"), "baskets")
    weighted = snapshot(_merge_duplicate_baskets(sorted_baskets)).filter(
        F.size("later") > 0
    )
    basket_count = weighted.agg(F.sum("baskets")).first()[0] or 0
    min_count = math.ceil(Fraction(str(min_support)) * basket_count)

    def filter_frequent(df: DataFrame) -> DataFrame:
        return _merge_duplicate_baskets(df.select("items", "baskets")).filter(
            F.col("baskets") >= min_count
        )

    # At most (mean basket size / min_support) items are frequent, regardless of the basket count.
    singletons = filter_frequent(
        weighted.select(F.explode("later").alias("items"), "baskets")
    )
    frequent_items = singletons.agg(F.collect_list("items")).scalar()
    frontier = weighted.select(
        F.slice("later", 1, 0).alias("items"),
        F.array_intersect("later", frequent_items).alias("later"),
        "baskets",
    )

    results = []
    while True:
        candidates = snapshot(
            _merge_duplicate_baskets(
                _extend_by_one_item(_merge_duplicate_baskets(frontier))
            )
        )
        results.append(filter_frequent(candidates))
        frontier = lookup_join(
            candidates.filter(F.size("later") > 0), results[-1], "items", "left_semi"
        )
        extension_count = frontier.agg(F.sum(F.pow(2, F.size("later")))).first()[0] or 0
        if extension_count <= max_enumerated_rows:
            results.append(filter_frequent(_extend_by_all_subsets(frontier)))
            return union_all(results).withColumn(
                "support", F.col("baskets") / basket_count
            )


def _merge_duplicate_baskets(df: DataFrame) -> DataFrame:
    keys = [name for name in df.columns if name != "baskets"]
    return df.groupBy(keys).agg(F.sum("baskets").alias("baskets"))


def _extend_by_one_item(df: DataFrame) -> DataFrame:
    return df.select("*", F.posexplode("later").alias("position", "item")).select(
        F.concat("items", F.array("item")).alias("items"),
        F.slice("later", F.col("position") + 2, F.size("later")).alias("later"),
        "baskets",
    )


def _extend_by_all_subsets(df: DataFrame) -> DataFrame:
    masks = F.sequence(F.lit(1), F.pow(2, F.size("later")).cast("long") - 1)
    subset = F.filter("later", lambda _, position: F.bit_get("mask", position) == 1)
    exploded = df.withColumn("mask", F.explode(masks))
    return exploded.select(F.concat("items", subset).alias("items"), "baskets")
