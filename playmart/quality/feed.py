"""Data profiling for the raw feed: timestamp formats, titles, event codes and time gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.codes import PLAY_CODE, codes_of, mentions_play
from playmart.functions.counting import total
from playmart.functions.times import extract_date, epoch_second, hit_time
from playmart.functions.titles import (
    has_multiple_segments,
    platform_of,
    extract_prefix,
    site_of,
)
from playmart.operators.intervals import aggregate_time_buckets
from playmart.operators.itemsets import frequent_itemsets
from playmart.plans.staging import get_staged_plays
from playmart.sources.scratch import snapshot


def profile_title_prefixes(hits: DataFrame) -> DataFrame:
    """Count plays per title prefix, with the platform and site that each prefix maps to."""
    title, prefix = F.col("title"), F.col("prefix")
    return (
        hits.filter(mentions_play(F.col("events")) & title.isNotNull())
        .groupBy(extract_prefix(title).alias("prefix"))
        .agg(
            F.count("*").alias("hits"),
            F.count_if(has_multiple_segments(title)).alias("piped_hits"),
        )
        .withColumns({"platform": platform_of(prefix), "site_name": site_of(prefix)})
        .select("prefix", "platform", "site_name", "hits", "piped_hits")
    )


def profile_platforms_and_sites(hits: DataFrame) -> DataFrame:
    """Return the play count and time range per platform and site that staging would derive."""
    return (
        get_staged_plays(hits)
        .groupBy("platform", "site_name")
        .agg(
            F.count("*").alias("plays"),
            F.min("date_time").alias("first_play"),
            F.max("date_time").alias("last_play"),
        )
    )


def profile_time_formats(hits: DataFrame) -> DataFrame:
    """Count total and parseable hits per timestamp pattern, with every digit masked as 9."""
    pattern = F.translate("date_time", "012345678", "9" * 9)
    return (
        hits.select(pattern.alias("shape"), hit_time(F.col("date_time")).alias("time"))
        .groupBy("shape")
        .agg(
            F.count("*").alias("hits"),
            F.count("time").alias("readable"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )


def profile_event_codes(hits: DataFrame) -> DataFrame:
    """Count hits per event code: in total, with the exact play code, and passing the loose filter."""
    counts = snapshot(
        _aggregate_code_lists(hits)
        .withColumn("is_play", F.array_contains("codes", PLAY_CODE))
        .withColumn("passes", mentions_play(F.col("events")))
        .select(
            "hits",
            "is_play",
            "passes",
            F.posexplode_outer("codes").alias("position", "code"),
        )
        .filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            total("hits").alias("hits"),
            total("hits", where=F.col("is_play")).alias("with_play_code"),
            total("hits", where=F.col("passes")).alias("passing_filter"),
            total("hits", where=F.col("position") == 0).alias("listed_first"),
        )
    )
    # Every hit with codes has exactly one first code, so this counts them without a second scan.
    hits_with_codes = counts.agg(F.sum("listed_first")).scalar()
    return counts.withColumn("share", F.col("hits") / hits_with_codes).drop(
        "listed_first"
    )


def find_frequent_code_sets(hits: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Find all code sets that occur in at least a ``min_support`` fraction of hits with codes."""
    baskets = _aggregate_code_lists(hits).withColumnsRenamed(
        {"codes": "items", "hits": "baskets"}
    )
    itemsets = frequent_itemsets(baskets, min_support)
    return itemsets.select(
        F.array_join("items", ",").alias("codes"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("hits"),
        "support",
    )


def find_time_gaps(hits: DataFrame, threshold_seconds: int = 900) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive hit timestamps.

    Hits are aggregated to the first and last timestamp per time bucket of that length. Buckets are
    sorted within each year; gaps between years come from a yearly aggregate of at most 9,999 rows.
    """
    timestamps = hits.select(hit_time(F.col("date_time")).alias("date_time"))
    buckets = snapshot(
        aggregate_time_buckets(timestamps, [], "date_time", threshold_seconds)
    )
    buckets = buckets.filter(F.col("first").isNotNull()).withColumn(
        "year", F.year("first")
    )
    previous_end = F.lag("last").over(Window.partitionBy("year").orderBy("first"))
    within_year_gaps = buckets.select(
        previous_end.alias("gap_start"), F.col("first").alias("gap_end")
    )

    year_bounds = buckets.groupBy("year").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    starts, ends = (
        F.sort_array(F.collect_list(column)) for column in ("first", "last")
    )
    cross_year_gaps = year_bounds.agg(
        F.arrays_zip(ends, F.slice(starts, 2, F.size(starts))).alias("turns")
    )
    return (
        within_year_gaps.union(cross_year_gaps.select(F.inline("turns")))
        .withColumn("gap_seconds", epoch_second("gap_end") - epoch_second("gap_start"))
        .filter(F.col("gap_seconds") > threshold_seconds)
    )


def compute_prefix_drift(hits: DataFrame) -> DataFrame:
    """Return daily counts of distinct and new title prefixes, with day-over-day distribution drift.

    ``drift`` is the total variation distance between the two distributions. Shares sum to 1 on both
    days, so it equals the sum of the share increases, and prefixes that disappeared need no rows.
    """
    title, day = F.col("title"), F.col("hit_day")
    counts = snapshot(
        hits.filter(mentions_play(F.col("events")) & has_multiple_segments(title))
        .groupBy(
            extract_date(hit_time(F.col("date_time"))).alias("hit_day"),
            extract_prefix(title).alias("prefix"),
        )
        .agg(F.count("*").alias("hits"))
    ).filter(day.isNotNull())

    # Safe to broadcast: one row per calendar day, regardless of feed size.
    daily_totals = counts.groupBy("hit_day").agg(F.sum("hits").alias("day_hits"))
    next_days = daily_totals.select(
        F.date_add(day, 1).alias("hit_day"), F.lit(True).alias("comparable")
    )

    prefix_window = Window.partitionBy("prefix").orderBy("hit_day")
    last_seen = F.lag(day).over(prefix_window)
    share = F.col("hits") / F.col("day_hits")
    previous_share = F.when(
        F.datediff(day, last_seen) == 1, F.lag(share).over(prefix_window)
    ).otherwise(0)
    share_delta = F.col("gain")
    return (
        counts.join(F.broadcast(daily_totals), "hit_day")
        .withColumns({"is_new": last_seen.isNull(), "gain": share - previous_share})
        .groupBy("hit_day")
        .agg(
            F.sum("hits").alias("hits"),
            F.count("*").alias("prefixes"),
            F.count_if("is_new").alias("new_prefixes"),
            F.least(total(share_delta, where=share_delta > 0), F.lit(1.0)).alias(
                "drift"
            ),
        )
        .join(F.broadcast(next_days), "hit_day", "left")
        .withColumn("drift", F.when(F.col("comparable"), F.col("drift")))
        .drop("comparable")
    )


def _aggregate_code_lists(hits: DataFrame) -> DataFrame:
    """Count ``hits`` and parse ``codes`` per ``events`` value; a few values cover most hits."""
    event_counts = hits.groupBy("events").agg(F.count("*").alias("hits"))
    return event_counts.withColumn("codes", codes_of(F.col("events")))
