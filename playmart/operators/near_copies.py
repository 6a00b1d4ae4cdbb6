"""Find near-duplicate texts at edit distance 1 without pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.lookup import lookup_join
from playmart.operators.sizing import repartition_if_small
from playmart.sources.scratch import snapshot

_NUM_BLOCKS = 6
_NO_DELETION = 0


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the edit-distance-1 graph.

    ``node`` and ``text`` must each be unique in ``texts``. Matching uses variants with one code
    point deleted: two texts differ by a substitution if deleting the same position gives the same
    variant, and by an insertion if one is a variant of the other. Texts that share a position and
    variant form a clique, so each gets a single edge to the lowest node, and the edge count grows
    with the number of texts instead of the number of pairs.
    """
    text, delete_pos = F.col("text"), F.col("cut")
    variant = F.concat(F.left(text, delete_pos - 1), F.substr(text, delete_pos + 1))
    variants = snapshot(
        _find_candidate_deletions(texts)
        .join(texts, "node")
        .withColumn("cut", F.explode("cuts"))
        .select("node", "cut", variant.alias("remainder"))
    )
    representatives = variants.groupBy("remainder", "cut").agg(
        F.min("node").alias("b"), F.count("*").alias("n")
    )
    representatives = snapshot(
        representatives.filter((F.col("n") > 1) | (delete_pos == _NO_DELETION)).drop(
            "n"
        )
    )
    probe_positions = F.explode(F.array(delete_pos, F.lit(_NO_DELETION))).alias("cut")
    probes = variants.filter(delete_pos != _NO_DELETION).select(
        F.col("node").alias("a"), "remainder", probe_positions
    )
    edges = lookup_join(probes, representatives, ["remainder", "cut"], "inner")
    return edges.filter(F.col("a") != F.col("b")).select("a", "b")


def _find_candidate_deletions(texts: DataFrame) -> DataFrame:
    """Return the deletion positions (``cuts``) per candidate ``node``, including ``_NO_DELETION``.

    A single edit falls within one block of the shorter text, and the two texts are identical outside
    it. A block therefore only needs deletions if another text has the same prefix and suffix. These
    are shuffled as hashes; collisions add extra candidates but never create or drop an edge.
    """
    text = F.col("text")
    size = F.col("size")
    block = F.col("block")
    start, end = (
        (size * boundary / _NUM_BLOCKS).cast("int") for boundary in (block, block + 1)
    )
    context_hash = F.xxhash64(
        size, block, F.left(text, start), F.right(text, size - end)
    )
    # Consider each text as both the shorter and the longer member of a pair.
    blocks = snapshot(
        repartition_if_small(texts, texts, "node")
        .withColumn("size", F.explode(F.array(F.length(text), F.length(text) - 1)))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(_NUM_BLOCKS - 1))))
        .select(
            "node",
            context_hash.alias("surroundings"),
            (start + 1).alias("first_cut"),
            (end + F.length(text) - size).alias("last_cut"),
        )
    )
    counts = blocks.groupBy("surroundings").count()
    shared_contexts = snapshot(counts.filter(F.col("count") > 1).select("surroundings"))
    candidate_positions = F.flatten(F.collect_list(F.sequence("first_cut", "last_cut")))
    return (
        lookup_join(blocks, shared_contexts, "surroundings", "left_semi")
        .groupBy("node")
        .agg(
            F.array_union(candidate_positions, F.array(F.lit(_NO_DELETION))).alias(
                "cuts"
            )
        )
    )
