"""Document clustering by spot signature similarity, without an all-pairs comparison.

The matcher is exact: it finds the same connected components as comparing all pairs. It prunes
candidates in four ways:

* Length filtering: fingerprints are partitioned by length, so similar ones are at most one
  partition apart.
* Prefix filtering: signatures are sorted rarest first, and only the prefix that a fingerprint can
  lose before falling below the threshold is indexed.
* Positional filtering: two posting list entries are compared only if enough signatures follow them.
* Pivoting: each posting list is first compared with its most representative entry, the pivot.
  Entries connected this way, typically most of a large near-duplicate cluster, are not compared
  with one another.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.grouping import with_component_min
from playmart.llm.spotsigs import SpotSettings, jaccard_similarity, spot_signatures
from playmart.operators.components import connected_components
from playmart.operators.lookup import lookup_join
from playmart.operators.sizing import estimate_task_count
from playmart.sources.scratch import snapshot, snapshot_with_cleanup

_POSTING_LIST_KEYS = ["partition", "signature"]
# Tolerance on the bounds, so that rounding never prunes a pair exactly at the threshold.
_EPSILON = 1e-9


def match_fingerprints(
    docs: DataFrame, threshold: float = 0.8, settings: SpotSettings = SpotSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints' ``jaccard_similarity`` is at least ``threshold``.
    Texts that are null or have no words form one component. Duplicate rows are preserved. A null id
    is chosen only if the component has no other id.
    """
    if not _EPSILON < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    doc_signatures = docs.select(
        "doc_id", spot_signatures("text", settings).alias("signatures")
    )
    return snapshot_with_cleanup(
        docs.sparkSession, lambda: _Matcher(doc_signatures, threshold).classes()
    )


class _Matcher:
    """Runs one similarity join. Each step is materialized with a file count sized to the input."""

    def __init__(self, signed: DataFrame, threshold: float):
        self.signed = snapshot(
            signed.withColumn("row", F.monotonically_increasing_id())
        )
        self.threshold = threshold
        self.bound = threshold - _EPSILON
        self.tasks = estimate_task_count(self.signed)

    def classes(self) -> DataFrame:
        members = self._members()
        entries = self._with_pivots(self._index(members))
        labels = connected_components(self._similar(entries)).toDF("node", "label")
        edges = self._similar(self._unsettled(entries, labels)).union(labels)
        components = with_component_min(members.drop("row"), edges, "doc_id")
        return components.select("doc_id", F.col("first").alias("class_id"))

    def _members(self) -> DataFrame:
        """Map each document to its ``node``, the smallest ``row`` with the same fingerprint."""
        digest = F.array(*(F.xxhash64(F.lit(salt), "signatures") for salt in range(2)))
        digests = self.signed.select("doc_id", "row", digest.alias("digest"))
        duplicate_digests = self._of_several(
            digests, ["digest"], F.min("row").alias("node")
        )
        node = F.coalesce("node", "row").alias("node")
        return self._store(
            lookup_join(digests, duplicate_digests, "digest").select(
                "doc_id", "row", node
            )
        )

    def _index(self, members: DataFrame) -> DataFrame:
        """Build posting lists of ``node``, ``size`` and remaining signature count (``left``).

        Signatures unique to one node sort first and can never match, so they count towards its size
        but are not indexed.
        """
        duplicate_rows = self._store(
            members.filter(F.col("row") != F.col("node")).select("row")
        )
        signature_sets = self._store(
            self.signed.join(duplicate_rows, "row", "left_anti")
        )
        node_signatures = signature_sets.select(
            F.col("row").alias("node"),
            F.size("signatures").alias("size"),
            F.explode("signatures").alias("signature"),
        )
        shared_signatures = snapshot(
            node_signatures.groupBy("signature").count().filter(F.col("count") > 1)
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature")))[
            "signature"
        ]
        length_bucket = F.floor(F.log("size") / -math.log(self.bound))
        return self._store(
            lookup_join(node_signatures, shared_signatures, "signature", "inner")
            .groupBy("node", "size")
            .agg(rarest_first.alias("shared"), F.count("*").alias("n"))
            .select(
                "node", "size", "n", F.posexplode("shared").alias("at", "signature")
            )
            .withColumn("left", F.col("n") - F.col("at"))
            .filter(F.col("left") >= self.bound * F.col("size"))
            .withColumn(
                "partition", F.explode(F.array(length_bucket, length_bucket + 1))
            )
            .select(*_POSTING_LIST_KEYS, "node", "size", "left")
        )

    def _with_pivots(self, index: DataFrame) -> DataFrame:
        """Return the non-pivot entries, each with its posting list's pivot as ``other``."""
        pivot_key = F.struct(
            (F.col("size") - F.col("left")).alias("rarer"), "node", "size", "left"
        )
        pivots = self._of_several(
            index, _POSTING_LIST_KEYS, F.min(pivot_key).alias("other")
        )
        entries = lookup_join(index, pivots, _POSTING_LIST_KEYS, "inner")
        return self._store(entries.filter(F.col("node") != F.col("other.node")))

    def _unsettled(self, entries: DataFrame, labels: DataFrame) -> DataFrame:
        """Pair each entry with every ``other`` in its posting list not yet known to be connected.

        Nodes with the same label are already connected. Entries with a list's most frequent label
        are paired only with the rest of that list.
        """
        labeled_entries = lookup_join(entries.drop("other"), labels, "node")
        labeled_entries = self._store(
            labeled_entries.withColumn("label", F.coalesce("label", "node"))
        )

        dominant_label = F.max(F.struct("count", "label"))["label"].alias("commonest")
        multi_label_lists = self._of_several(
            labeled_entries.groupBy(*_POSTING_LIST_KEYS, "label").count(),
            _POSTING_LIST_KEYS,
            dominant_label,
        )
        minority_entries = lookup_join(
            labeled_entries, multi_label_lists, _POSTING_LIST_KEYS, "inner"
        ).filter(F.col("label") != F.col("commonest"))
        probes = minority_entries.select(
            *_POSTING_LIST_KEYS,
            F.struct("node", "size", "left", "label").alias("other"),
        )

        # Long posting lists have few distinct (size, left) groups, and most can be pruned entirely.
        size_groups = self._store(
            labeled_entries.select(*_POSTING_LIST_KEYS, "size", "left").distinct()
        )
        filtered_probes = self._store(
            lookup_join(probes, size_groups, _POSTING_LIST_KEYS, "inner").filter(
                self._is_within_reach()
            )
        )
        candidates = lookup_join(
            labeled_entries, filtered_probes, size_groups.columns, "inner"
        )
        return candidates.filter(F.col("label") != F.col("other.label"))

    def _is_within_reach(self) -> Column:
        """Return the positional filter predicate.

        At two nodes' rarest common signature, the smaller ``left`` is an upper bound on overlap.
        """
        max_overlap = F.least("left", "other.left")
        return max_overlap >= self.bound * (
            F.col("size") + F.col("other.size") - max_overlap
        )

    def _similar(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the similarity threshold, with ``a < b``."""
        endpoints = F.least("node", "other.node"), F.greatest("node", "other.node")
        pairs = (
            candidates.filter(self._is_within_reach()).select(*endpoints).toDF("a", "b")
        )
        pairs = joined_pairs = self._store(pairs.distinct())

        candidate_rows = self._store(
            pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
        )
        signature_sets = self._store(
            self.signed.join(candidate_rows, "row", "left_semi").select(
                "row", "signatures"
            )
        )
        for side in ("a", "b"):
            joined_pairs = lookup_join(
                joined_pairs,
                signature_sets.toDF(side, f"set_{side}"),
                side,
                "inner",
                traffic=pairs,
            )
        similar_pairs = joined_pairs.filter(
            jaccard_similarity("set_a", "set_b") >= self.threshold
        )
        return self._store(similar_pairs.select("a", "b"))

    def _of_several(
        self, df: DataFrame, keys: list[str], agg_expr: Column
    ) -> DataFrame:
        """Aggregate by ``keys``, keeping only groups with more than one row."""
        groups = df.groupBy(keys).agg(agg_expr, F.count("*").alias("n"))
        return self._store(groups.filter(F.col("n") > 1).drop("n"))

    def _store(self, df: DataFrame) -> DataFrame:
        return snapshot(df.coalesce(self.tasks))
