"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within a source, documents get consecutive intervals starting at a random offset, each as long as
the document's expected copy count. A document is emitted once per integer in its interval, which
rounds its expected count down or up. Because documents are sorted by size, a source misses its
target by less than its largest document. Everything here is DataFrame code that runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.hashing import row_hash
from playmart.llm.prefix_sums import with_prefix_sum
from playmart.operators.lookup import lookup_join
from playmart.operators.sizing import estimate_task_count
from playmart.sources.scratch import snapshot

# Fixed-point scale for expected copy counts, so that their sums are exact. A source can emit
# 2**39 copies before a sum overflows.
_PARTS = 2**24


@dataclass(frozen=True)
class MixSettings:
    """Output size and per-source upsampling limit for the mix."""

    #: The size of the mix, as a multiple of the total input size.
    scale: float = 1.5
    #: Caps each target at this multiple of its source's size. The excess goes to the other sources.
    max_repeats: float = 2.0
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Compute the copy count for each row of ``docs``, which must also have a ``source`` column.

    ``weights`` has ``source`` and ``weight`` columns, and ``size`` defaults to the text's word
    count. The result has the full input ``row`` as a struct, its ``size`` and ``copies``, and the
    ``source_size`` and ``target`` of its source. It depends only on the rows and the seed.

    A null source is treated like any other. Sources without a positive weight get no copies, and
    multiple weights for a source are summed. Rows of size 0, such as null and empty texts, also get
    no copies. Ties on size are broken by id, then content. Duplicate rows are sampled separately.
    """
    size = (
        word_count("text") if size is None else F.coalesce(size, F.lit(0)).cast("long")
    )
    sized_docs = docs.select(
        F.struct("*").alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("group"),
        size.alias("size"),
        F.struct("doc_id", row_hash(docs).alias("content")).alias("identity"),
    )
    sizes = snapshot(sized_docs.drop("row"))
    targets = _compute_source_targets(sizes, weights, settings)

    def with_expected_copies(df: DataFrame) -> DataFrame:
        expected = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0)
        return lookup_join(df, targets, "group", traffic=sizes).select(
            *df.drop(*sizes.columns).columns,
            "source_size",
            "target",
            F.struct(*sizes.columns).alias("key"),
            F.rint(expected * _PARTS).cast("long").alias("amount"),
        )

    offset = F.pmod(F.xxhash64(F.lit(settings.seed), "key.group"), F.lit(_PARTS))
    copies = F.floor(((F.col("before") + offset) % _PARTS + F.col("amount")) / _PARTS)
    # Sorting by size clusters long documents. This cost limits the skew: a range partition gets at
    # most about twice its share of both words and rows.
    mean_size = sizes.agg(F.avg("size")).first()[0] or 1
    cost = F.col("key.size") / mean_size + 1
    return with_prefix_sum(
        with_expected_copies(sized_docs), with_expected_copies(sizes), cost
    ).select(
        "row", "key.size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Repeat each row, unchanged, according to ``plan_mix``. Copies are made after the shuffle."""
    plan = plan_mix(docs, weights, settings, size)
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``target``: its weight times a shared factor, up to its cap."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    source_weights = weights.select(
        F.struct("source").alias("group"), weight.alias("weight")
    )
    combined = sizes.select("group", "size").unionByName(
        source_weights, allowMissingColumns=True
    )
    totals = [F.sum("size").alias("source_size"), F.sum("weight").alias("weight")]
    sources = snapshot(
        combined.groupBy("group")
        .agg(*totals)
        .fillna(0)
        .coalesce(estimate_task_count(sizes))
    )

    # Water-filling: each iteration caps more sources and raises the factor for the rest.
    cap = settings.max_repeats * F.col("source_size")
    factor = 0.0
    while True:
        is_capped = cap <= factor * F.col("weight")
        allocated = settings.max_repeats * F.sum(
            F.when(is_capped, F.col("source_size")).otherwise(0)
        )
        remaining = settings.scale * F.sum("source_size") - allocated
        next_factor = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_factor is None or next_factor <= factor * (1 + 1e-12):
            target = F.least(cap, factor * F.col("weight"))
            return sources.select("group", "source_size", target.alias("target"))
        factor = next_factor
