"""Process raw documents into shuffled training shards in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is materialized as Parquet on shared storage. All but the last preserve the input columns.

Every stage handles texts of any length without truncation, returns empty output for empty input,
and passes through extra columns of any name, except for the three that the last stage sets.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.llm.decontamination import drop_contaminated
from playmart.llm.language_id import filter_by_language_score, train_language_id
from playmart.llm.mixing import mix_sources
from playmart.llm.queries import read_corpus_table, assign_cyclic_weights, is_held_out
from playmart.llm.sharding import assign_shards, write_shards
from playmart.llm.simhash import drop_near_duplicates
from playmart.session import build_session
from playmart.sources.scratch import scratch_scope, snapshot_with_cleanup


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a labelled language.

    The filter depends only on the text, so duplicate rows get the same result. Rows with a null id
    or language are excluded from training but still scored. If there are no labels, every text
    that contains a letter is kept.
    """
    return filter_by_language_score(
        docs, train_language_id(docs.filter(~is_held_out()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster.

    Documents are linked if the SimHashes of their 3-word shingles are within Hamming distance 3.
    Null texts and texts without words form one cluster. Null ids sort last, ties on id are broken
    by content, and exact duplicates are reduced to one row.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept, and nothing is dropped if the benchmark has no words. The filter
    depends only on the text, so duplicates get the same result and nulls elsewhere have no effect.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size. Copies keep the original id.

    Null is treated as its own source. Null texts and texts without words do not count toward a
    target and are dropped. Rows of equal size are sampled in id and content order, and duplicate
    rows are sampled individually.
    """
    return mix_sources(docs, assign_cyclic_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including copies, a unique (``shard``, ``slot``) in 16 shuffled shards.

    No rows are dropped, even those with null or empty values. ``row_number`` is ordered by id
    (nulls first), then by content.
    """
    return assign_shards(docs)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = snapshot_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, write the shards and clean up intermediate data."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("out", help="the new folder for the shards")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        write_shards(run(spark, args.folder), args.out)


if __name__ == "__main__":
    main()
