"""Schema definitions for the input feed and the star schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DATE = DateType()
BOOLEAN = BooleanType()
INTEGER = IntegerType()
TIMESTAMP_NTZ = TimestampNTZType()

# Maximum string length accepted by the warehouse, in code points.
MAX_TEXT_LENGTH = 255


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The three string fields of a log record in a hit file.
HIT_FIELDS = columns(date_time=TEXT, title=TEXT, events=TEXT)

# Log records with their source position. Rows with the same file_id and line_no are duplicates.
RAW_HITS = columns(file_id=LONG, line_no=LONG, date_time=TEXT, title=TEXT, events=TEXT)

# Raw log files, with the full CSV content in body.
HIT_FILES = columns(file_id=LONG, object_key=TEXT, landed_at=TIMESTAMP_NTZ, body=TEXT)

# Object-created notifications, possibly duplicated. file_id is null unless the object is a log file.
FILE_NOTICES = columns(
    notice_id=LONG, file_id=LONG, received_at=TIMESTAMP_NTZ, object_key=TEXT
)

# Plays with natural keys (staging) and surrogate keys (facts). Neither table has a primary key:
# identical rows are separate plays.
STAGED_HITS = columns(
    date_time=TIMESTAMP_NTZ, events=TEXT, platform=TEXT, site_name=TEXT, video=TEXT
)
FACT_PLAYS = columns(
    date_time=TIMESTAMP_NTZ, platform_id=LONG, site_id=LONG, video_id=LONG
)

# Lineage is tracked by file_id and line_no for table sources, and by file_path for file sources.
REJECTED_HITS = columns(
    file_id=LONG,
    line_no=LONG,
    file_path=TEXT,
    date_time=TEXT,
    title=TEXT,
    events=TEXT,
    corrupt_record=TEXT,
    reason=TEXT,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension with natural key ``value`` and optional surrogate key ``surrogate``."""

    name: str
    value: str
    surrogate: str | None = None

    @property
    def key(self) -> str:
        """The join key between the fact table and this dimension."""
        return self.surrogate or self.value

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def delta_table(self) -> str:
        return f"delta_{self.name}"

    @property
    def schema(self) -> StructType:
        surrogate_fields = [FACT_PLAYS[self.surrogate]] if self.surrogate else []
        return StructType([*surrogate_fields, STAGED_HITS[self.value]])

    @property
    def delta_schema(self) -> StructType:
        return StructType([STAGED_HITS[self.value]])


DIM_DATE = Dimension("date", "date_time")
DIM_PLATFORM = Dimension("platform", "platform", "platform_id")
DIM_SITE = Dimension("site", "site_name", "site_id")
DIM_VIDEO = Dimension("video", "video", "video_id")
NAMED_DIMENSIONS = (DIM_PLATFORM, DIM_SITE, DIM_VIDEO)
DIMENSIONS = (DIM_DATE, *NAMED_DIMENSIONS)

# Dimension and fact tables that hold the star schema's historical data.
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), "fact_plays")

# Tables with string columns.
TEXT_TABLES = ("staged_hits", *(dimension.table for dimension in NAMED_DIMENSIONS))

# Maps dimensions to their DataFrames.
DimensionFrames = Mapping[Dimension, DataFrame]
