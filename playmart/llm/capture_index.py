"""Build each URL's capture history with an external merge sort (Knuth, volume 3, 5.4.1).

Each task sorts the captures from its archives into a run and materializes it. The runs are then
range-partitioned, and each task merges the run segments in its range with a loser tree. A URL's
history can span partitions, so heavily captured URLs do not cause skew.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.sources.scratch import snapshot

Item = TypeVar("Item")

_SORT_COLUMNS = ["url_key", "micros", "page", "archive", "offset"]
# Captures host, port, path and query, discarding the scheme and user info. Matches any string.
_URL_PATTERN = (
    r"(?s)\A(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"([^/?#]*?)(:[0-9]*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)="


def url_key(url: Column | str) -> Column:
    """Return a canonical SURT-style key, so equivalent URLs match and a site's pages sort together.

    ``https://www.Example.org:443/a/?b=2&a=1#top`` becomes ``org,example)/a?a=1&b=2``. Null is
    treated as an empty URL.
    """
    lowercased = F.lower(F.make_valid_utf8(F.coalesce(url, F.lit(""))))
    host, port, path, query = (
        F.regexp_extract(lowercased, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www[0-9]*\.", ""), r"\.")
    query_params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    return F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.rtrim(
            F.concat(F.lit("?"), F.array_join(F.sort_array(query_params), "&")),
            F.lit("?"),
        ),
    )


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Perform a k-way merge of ascending runs using a loser tree, with one comparison per level.

    Each leaf is a run, and each internal node stores the run that lost the comparison there. After
    the winning run advances, only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(run_idx: int, other_idx: int) -> bool:
        return heads[run_idx] is not None and (
            heads[other_idx] is None or heads[run_idx] < heads[other_idx]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def merge_capture_index(captures_df: DataFrame, merge_rows: int = 100_000) -> DataFrame:
    """Add ``url_key`` and two zero-based row numbers to the captures from ``read_archives``.

    ``position`` is the global row number ordered by URL key and timestamp, and ``capture_no`` is
    the row number within each key. Ties are broken by page id, then by archive and offset. Null
    timestamps and ids sort first, and duplicate rows get distinct numbers. Payloads are dropped,
    and existing columns with the new names are overwritten. Each task merges about ``merge_rows``
    captures.
    """
    spark = captures_df.sparkSession
    min_long = F.lit(-(2**63))
    entries_df = captures_df.drop("payload").select(
        url_key("url").alias("url_key"),
        F.coalesce(F.unix_micros("captured_at"), min_long).alias("micros"),
        F.coalesce("page_id", min_long).alias("page"),
        F.coalesce("archive", F.lit("")).alias("archive"),
        F.coalesce("offset", min_long).alias("offset"),
        F.struct("*").alias("capture"),
    )
    run_columns = {
        "run": F.spark_partition_id(),
        "step": F.monotonically_increasing_id(),
    }
    runs_df = snapshot(
        entries_df.sortWithinPartitions(_SORT_COLUMNS).withColumns(run_columns)
    )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(runs_df.count() / merge_rows)
    )
    partitioned_df = runs_df.repartitionByRange(num_partitions, *_SORT_COLUMNS)
    schema = StructType([runs_df.schema["url_key"], runs_df.schema["capture"]])
    schema = schema.add("place", "long").add("visit", "long")
    merged_df = snapshot(
        partitioned_df.mapInArrow(_merge_range, schema).withColumn(
            "range", F.spark_partition_id()
        )
    )

    # The offsets table has one row per partition, so it is small enough to broadcast.
    with_offsets_df = merged_df.join(
        F.broadcast(_compute_range_offsets(merged_df)), "range"
    )
    is_first_key = F.col("visit") == F.col("place")
    capture = (
        F.col("capture")
        .withField("url_key", F.col("url_key"))
        .withField("position", F.col("place") + F.col("places"))
        .withField(
            "capture_no",
            F.col("visit") + F.when(is_first_key, F.col("visits")).otherwise(0),
        )
    )
    return with_offsets_df.select(capture.alias("capture")).select("capture.*")


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one range partition's run segments and number its rows, both overall and per key."""
    if not (input_batches := list(batches)):
        return
    # A shuffle does not preserve row order, so sort by step to restore each run segment.
    segments = pa.Table.from_batches(input_batches).sort_by("step")
    sort_keys = list(
        zip(
            *(segments[name].to_pylist() for name in _SORT_COLUMNS),
            count(),
            strict=False,
        )
    )
    run_bounds = np.flatnonzero(
        np.diff(segments["run"].to_numpy(), prepend=-1, append=-1)
    )
    sort_indices = [
        key[-1]
        for key in merge_runs(
            [sort_keys[start:end] for start, end in pairwise(run_bounds)]
        )
    ]

    merged = segments.select(["url_key", "capture"]).take(sort_indices)
    positions = np.arange(len(sort_indices))
    url_keys = merged["url_key"].to_numpy()
    positions_in_key = positions - np.maximum.accumulate(
        positions * (url_keys != np.roll(url_keys, 1))
    )
    yield from merged.append_column("place", [positions]).append_column(
        "visit", [positions_in_key]
    ).to_batches()


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Count the rows before each range, in total (``places``) and for its first key (``visits``)."""
    last_row = F.max(F.struct("place", "visit", "url_key")).alias("last")
    bounds_df = merged_df.groupBy("range").agg(
        F.min("url_key").alias("first_key"), last_row
    )
    offsets = []
    row_offset = 0
    prev_row = Row(visit=0, url_key=None)
    for range_id, first_key, last_row in sorted(bounds_df.collect()):
        first_key_offset = prev_row.visit + 1 if first_key == prev_row.url_key else 0
        offsets.append(
            {"range": range_id, "places": row_offset, "visits": first_key_offset}
        )
        row_offset += last_row.place + 1
        last_key_offset = first_key_offset if last_row.url_key == first_key else 0
        prev_row = Row(visit=last_row.visit + last_key_offset, url_key=last_row.url_key)
    schema = pa.schema(
        {"range": pa.int32(), "places": pa.int64(), "visits": pa.int64()}
    )
    return merged_df.sparkSession.createDataFrame(pa.Table.from_pylist(offsets, schema))
