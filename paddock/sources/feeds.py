"""The eight racing feeds: declared schemas, keys, names and delivery formats.

A feed arrives as dated deliveries.  Each delivery is a folder of files in
the feed's own format (CSV with or without a header, JSON lines, nested JSON
or multi-line JSON documents).  Deliveries are laid out as
``<raw_root>/<feed>/file_date=<YYYY-MM-DD>/``, so that a single scan with
partition discovery reads every delivery and ``file_date`` filters prune
whole folders.  A landed copy of a feed may also be a Parquet table holding
all deliveries with a ``file_date`` column; both read with the same declared
schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType)

BIGINT = LongType()

# Source label that the full load passes to every feed.
DEFAULT_SOURCE = "Ergast API"
# Environment tag stamped on processed circuits.
DEFAULT_ENVIRONMENT = "production"


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is delivered and how its processed table is shaped."""

    name: str
    schema: StructType                  # declared schema of a delivered row
    file_format: str                    # csv_header | csv_folder | json_lines | json_multiline
    key: tuple[str, ...]                # delivered names that identify a row
    renames: dict[str, str]             # delivered name -> processed name
    dropped: tuple[str, ...] = ()       # delivered columns left out
    kind: str = "dimension"             # dimension (replaced whole) or fact (upserted)
    null_key_filter: tuple[str, ...] = ()   # rows with a NULL here are set aside
    partition_by: str | None = None     # processed layout column
    lineage: tuple[str, ...] = ("ingestion_date", "data_source", "file_date")
    extra: dict[str, str] = field(default_factory=dict)

    @property
    def first_column(self) -> str:
        return self.schema.fields[0].name

    @property
    def processed_key(self) -> tuple[str, ...]:
        return tuple(self.renames.get(c, c) for c in self.key)

    def with_file_date(self) -> StructType:
        return StructType(list(self.schema.fields) + [StructField("file_date", StringType(), True)])


CIRCUITS = FeedSpec(
    name="circuits",
    schema=_schema(("circuitId", BIGINT), ("circuitRef", StringType()), ("name", StringType()),
                   ("location", StringType()), ("country", StringType()), ("lat", DoubleType()),
                   ("lng", DoubleType()), ("alt", IntegerType()), ("url", StringType())),
    file_format="csv_header",
    key=("circuitId",),
    renames={"circuitId": "circuit_id", "circuitRef": "circuit_ref", "lat": "latitude",
             "lng": "longitude", "alt": "altitude"},
    dropped=("url",),
    null_key_filter=("circuitId",),
)

RACES = FeedSpec(
    name="races",
    schema=_schema(("raceId", BIGINT), ("year", IntegerType()), ("round", IntegerType()),
                   ("circuitId", BIGINT), ("name", StringType()), ("date", DateType()),
                   ("time", StringType()), ("url", StringType())),
    file_format="csv_header",
    key=("raceId",),
    renames={"raceId": "race_id", "year": "race_year", "circuitId": "circuit_id"},
    dropped=("date", "time", "url"),
    null_key_filter=("raceId",),
    partition_by="race_year",
    lineage=("ingestion_date",),
)

CONSTRUCTORS = FeedSpec(
    name="constructors",
    schema=_schema(("constructorId", BIGINT), ("constructorRef", StringType()),
                   ("name", StringType()), ("nationality", StringType()), ("url", StringType())),
    file_format="json_lines",
    key=("constructorId",),
    renames={"constructorId": "constructor_id", "constructorRef": "constructor_ref"},
    dropped=("url",),
    null_key_filter=("constructorId",),
)

DRIVER_NAME = StructType([StructField("forename", StringType(), True),
                          StructField("surname", StringType(), True)])

DRIVERS = FeedSpec(
    name="drivers",
    schema=_schema(("driverId", BIGINT), ("driverRef", StringType()), ("number", IntegerType()),
                   ("code", StringType()), ("name", DRIVER_NAME), ("dob", DateType()),
                   ("nationality", StringType()), ("url", StringType())),
    file_format="json_lines",
    key=("driverId",),
    renames={"driverId": "driver_id", "driverRef": "driver_ref"},
    dropped=("url",),
    null_key_filter=("driverId",),
)

RESULTS = FeedSpec(
    name="results",
    schema=_schema(("resultId", BIGINT), ("raceId", BIGINT), ("driverId", BIGINT),
                   ("constructorId", BIGINT), ("number", IntegerType()), ("grid", IntegerType()),
                   ("position", IntegerType()), ("positionText", StringType()),
                   ("positionOrder", IntegerType()), ("points", FloatType()),
                   ("laps", IntegerType()), ("time", StringType()),
                   ("milliseconds", IntegerType()), ("fastestLap", IntegerType()),
                   ("rank", IntegerType()), ("fastestLapTime", StringType()),
                   ("fastestLapSpeed", FloatType()), ("statusId", StringType())),
    file_format="json_lines",
    key=("resultId", "raceId"),
    renames={"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id", "positionText": "position_text",
             "positionOrder": "position_order", "fastestLap": "fastest_lap",
             "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
    dropped=("statusId",),
    kind="fact",
    null_key_filter=("resultId", "raceId", "driverId"),
    partition_by="race_id",
)

PIT_STOPS = FeedSpec(
    name="pit_stops",
    schema=_schema(("raceId", BIGINT), ("driverId", BIGINT), ("stop", StringType()),
                   ("lap", IntegerType()), ("time", StringType()), ("duration", StringType()),
                   ("milliseconds", IntegerType())),
    file_format="json_multiline",
    key=("raceId", "driverId", "stop"),
    renames={"raceId": "race_id", "driverId": "driver_id"},
    kind="fact",
    null_key_filter=("raceId", "driverId", "stop"),
    partition_by="race_id",
)

LAP_TIMES = FeedSpec(
    name="lap_times",
    schema=_schema(("raceId", BIGINT), ("driverId", BIGINT), ("lap", IntegerType()),
                   ("position", IntegerType()), ("time", StringType()),
                   ("milliseconds", IntegerType())),
    file_format="csv_folder",
    key=("raceId", "driverId", "lap"),
    renames={"raceId": "race_id", "driverId": "driver_id"},
    kind="fact",
    null_key_filter=("raceId", "driverId", "lap"),
    partition_by="race_id",
)

QUALIFYING = FeedSpec(
    name="qualifying",
    schema=_schema(("qualifyId", BIGINT), ("raceId", BIGINT), ("driverId", BIGINT),
                   ("constructorId", BIGINT), ("number", IntegerType()),
                   ("position", IntegerType()), ("q1", StringType()), ("q2", StringType()),
                   ("q3", StringType())),
    file_format="json_multiline",
    key=("qualifyId", "raceId"),
    renames={"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
             "constructorId": "constructor_id"},
    kind="fact",
    null_key_filter=("qualifyId", "raceId"),
    partition_by="race_id",
)

FEEDS: dict[str, FeedSpec] = {spec.name: spec for spec in (
    CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)}

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")


# ---------------------------------------------------------------------------
# Reading
# ---------------------------------------------------------------------------

def read_landed(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """Read a landed Parquet copy of a feed (all deliveries, with file_date)."""
    schema = spec.with_file_date()
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_delivered(spark: SparkSession, feed_dir: str, spec: FeedSpec) -> DataFrame:
    """Read delivered files of a feed with its declared schema.

    ``feed_dir`` holds ``file_date=<date>`` folders; ``file_date`` comes from
    the folder name, so filters on it prune folders before any file is
    opened.  Parsing is permissive, as delivered files are: an unreadable
    field becomes NULL and the rest of the row survives.
    """
    schema = spec.with_file_date()
    reader = spark.read.schema(schema)
    if spec.file_format == "csv_header":
        df = reader.csv(feed_dir, header=True)
    elif spec.file_format == "csv_folder":
        df = reader.csv(feed_dir, header=False)
    elif spec.file_format == "json_lines":
        df = reader.json(feed_dir)
    elif spec.file_format == "json_multiline":
        df = reader.json(feed_dir, multiLine=True)
    else:
        raise ValueError(f"unknown delivery format {spec.file_format!r}")
    return df.select(*schema.fieldNames())


def read_untyped_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read CSV files with no schema: every column is text (``_c0`` ... without a header)."""
    return spark.read.csv(path, header=header)


def read_inferred_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines with an inferred schema, as an exploratory user does.

    Integers infer as BIGINT, fractions as DOUBLE and dates stay text.
    """
    return spark.read.json(path)


# ---------------------------------------------------------------------------
# Writing deliveries (export in the feed's own format)
# ---------------------------------------------------------------------------

def write_delivered(df: DataFrame, feed_dir: str, spec: FeedSpec, mode: str = "errorifexists",
                    races_per_document: int = 2000) -> None:
    """Write feed rows (with ``file_date``) as delivery folders in the feed's format.

    Rows are dealt by delivery first, so a delivery has few files, however many
    tasks write.  Multi-line JSON documents hold one array each; the races of a
    delivery are spread over documents of about ``races_per_document`` races, so
    no document grows with the size of a delivery.
    """
    cols = spec.schema.fieldNames()
    writer_df = df.select(*cols, "file_date")
    if spec.file_format != "json_multiline":
        writer_df = writer_df.repartitionByRange("file_date", spec.key[-1], spec.first_column)
    if spec.file_format in ("csv_header", "csv_folder"):
        # Text is written exactly as delivered: no trimming of surrounding spaces.
        (writer_df.write.mode(mode).partitionBy("file_date")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(feed_dir, header=spec.file_format == "csv_header"))
    elif spec.file_format == "json_lines":
        writer_df.write.mode(mode).partitionBy("file_date").json(feed_dir)
    elif spec.file_format == "json_multiline":
        documents = writer_df.groupBy("file_date").agg(
            F.ceil((F.count_distinct("raceId") + 1) / races_per_document).alias("_documents"))
        docs = (writer_df.join(F.broadcast(documents), "file_date")
                .groupBy("file_date", F.pmod(F.hash("raceId"), "_documents").alias("_document"))
                .agg(F.concat(F.lit("[\n"), F.concat_ws(",\n", F.collect_list(F.to_json(F.struct(*cols)))),
                              F.lit("\n]")).alias("value")))
        # One row per file, so every file is one JSON array.
        (docs.select("file_date", "value").write.mode(mode).option("maxRecordsPerFile", 1)
         .partitionBy("file_date").text(feed_dir))
    else:
        raise ValueError(f"unknown delivery format {spec.file_format!r}")
