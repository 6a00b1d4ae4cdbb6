"""Queries that run each corpus operator with default settings on a data directory's full tables.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``), plus
``labels``, ``benchmark`` and ``pages`` for the queries that need them. It is never modified.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.capture_index import merge_capture_index
from playmart.llm.decontamination import find_contamination
from playmart.llm.language_id import identify_languages, train_language_id
from playmart.llm.mixing import plan_mix, word_count
from playmart.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from playmart.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from playmart.llm.sharding import assign_shards
from playmart.llm.simhash import group_near_duplicates
from playmart.llm.toxicity import score_toxicity, train_toxicity
from playmart.llm.warc import read_archives, write_archives
from playmart.operators.ranking import with_row_number
from playmart.operators.sizing import estimate_task_count
from playmart.sources.dataset import table_path
from playmart.sources.scratch import scratch_path, snapshot

#: Source weights, assigned round-robin in source name order.
WEIGHT_CYCLE = (3, 1, 2)
TOXICITY_THRESHOLD = 0.3

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, sizes
    WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT seen.id, item.id::VARCHAR AS item_id,
           unnest(range(seen.first, seen.first + seen.size)) AS word
    FROM windows AS seen JOIN windows AS item USING (passage)
    WHERE item.is_item AND NOT seen.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the classifiers' 25% holdout split. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``WEIGHT_CYCLE`` in code point order, nulls last."""
    sources = docs.select("source")
    distinct_sources = snapshot(
        sources.distinct().coalesce(estimate_task_count(sources))
    )
    ranked_sources = with_row_number(
        distinct_sources, [F.col("source").asc_nulls_last()], "place", after=-1
    )
    weight = F.get(
        F.lit(list(WEIGHT_CYCLE)), (F.col("place") % len(WEIGHT_CYCLE)).cast("int")
    )
    return ranked_sources.select("source", weight.alias("weight"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a masked language model trained on the full corpus."""
    docs = read_corpus_table(spark, data_dir)
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    docs = read_corpus_table(spark, data_dir)
    word_counts = snapshot(
        docs.select("doc_id", "source", word_count("text").alias("words"))
    )
    plan = plan_mix(
        word_counts, assign_cyclic_weights(word_counts), size=F.col("words")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, flagging held-out documents for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_id(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, flagging held-out documents for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_toxicity(docs.filter(~is_held_out()), labels.filter(~is_held_out()))
    predicted_label = (
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored_docs = score_toxicity(docs, model)
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted_label
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to the scratch directory, read them back and return the merged index.

    The table has no fetch timestamps, so each URL's captures are ordered by page id.
    """
    path = scratch_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), path, captured_at=F.lit(None)
    )
    index = merge_capture_index(read_archives(spark, path, payloads=False))
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*record_columns, "url_key", "position", "capture_no")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    components = group_near_duplicates(read_corpus_table(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets, and hash the spans that match known patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, SECRET_PATTERNS),
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shuffled shards, with its size and checksum.

    The size includes one byte for the document separator. ``law`` names the balancing criterion,
    here row count. Adding a shard would reassign most rows, so ``grown_shard`` is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(text_bytes).cast("long") + 1).alias("size")
    checksum = F.crc32(text_bytes).alias("text_crc32")
    docs = snapshot(read_corpus_table(spark, data_dir).select("doc_id", size, checksum))
    return assign_shards(docs).select(
        *docs.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
