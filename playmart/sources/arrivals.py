"""File discovery for input directories and object stores, without reading file contents."""

import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import TEXT, columns
from playmart.sources import files
from playmart.sources.dataset import FILE_STREAM_OPTIONS

#: Takes distinct ``object_key`` rows and returns those that exist, with the object's ``path``.
ObjectStore = Callable[[DataFrame], DataFrame]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_OBJECT_PATHS_SCHEMA = columns(object_key=TEXT, path=TEXT)
_LISTING_KEY_THRESHOLD = 64
_MAX_CONCURRENT_LOOKUPS = 16


def stream_file_names(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new non-empty file in ``input_dir`` without opening it."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**FILE_STREAM_OPTIONS)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(input_dir).select("path")


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Return ``file_path`` and ``modified_at`` for each file in a ``stream_file_names`` micro-batch.

    Reads the stream's checkpoint, which also lists empty files even though they produce no rows.
    """
    reader = spark.read.schema("path string, timestamp long, batchId long")
    log_entries = reader.json(f"{checkpoint_dir}/sources/0/{batch_id}{{,.compact}}")
    return log_entries.filter(F.col("batchId") == batch_id).select(
        F.col("path").alias("file_path"),
        F.timestamp_millis("timestamp").alias("modified_at"),
    )


def decode_file_uri(uri: Column | str) -> Column:
    """Convert a percent-encoded ``file_path`` URI to an unescaped Hadoop path."""
    normalized_uri = F.regexp_replace(uri, r"^(\w+):///", "$1:/")
    return F.url_decode(F.replace(normalized_uri, F.lit("+"), F.lit("%2B")))


def make_folder_store(spark: SparkSession, root: str) -> ObjectStore:
    """Create an object store keyed by file path relative to ``root``, preventing path traversal.

    Directories with many requested keys are listed once. Other keys are looked up individually,
    so the cost of a small batch of notifications does not grow with the size of the store.
    """

    def resolve_paths(keys_df: DataFrame) -> DataFrame:
        object_keys = (row.object_key for row in keys_df.toLocalIterator())
        valid_keys = (
            key for key in object_keys if not {"", ".", ".."} & set(key.split("/"))
        )
        return spark.createDataFrame(
            list(_find_files(spark, root.rstrip("/"), valid_keys)), _OBJECT_PATHS_SCHEMA
        )

    return resolve_paths


def _find_files(
    spark: SparkSession, root: str, keys: Iterable[str]
) -> Iterator[tuple[str, str]]:
    """Yield ``(key, full path)`` for each key that resolves to a file under ``root``."""
    keys_by_folder = defaultdict(dict)
    point_lookup_keys = []
    for key in keys:
        folder, name = posixpath.split(key)
        if files.is_hidden(name):
            point_lookup_keys.append(key)
        else:
            keys_by_folder[folder][name] = key
    for folder, keys_by_name in keys_by_folder.items():
        if len(keys_by_name) < _LISTING_KEY_THRESHOLD:
            point_lookup_keys.extend(keys_by_name.values())
        else:
            listing = files.list_files(spark, f"{root}/{folder}")
            yield from (
                (key, listing[name])
                for name, key in keys_by_name.items()
                if name in listing
            )
    with ThreadPoolExecutor(_MAX_CONCURRENT_LOOKUPS) as pool:
        paths = pool.map(
            lambda key: files.find_file(spark, f"{root}/{key}"), point_lookup_keys
        )
        yield from (
            (key, path)
            for key, path in zip(point_lookup_keys, paths, strict=True)
            if path
        )
