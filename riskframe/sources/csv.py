"""CSV folders with a header line, as the training export is stored."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Keep leading and trailing spaces of strings; Spark trims them on write by default.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What a field without any characters is read as; no delivered text equals it.
_MISSING = "\x01missing\x01"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header line in every data file, replacing the folder.

    ``single_file=True`` funnels the last stage through one task to produce exactly one
    data file; leave it off for large tables so every task writes its own part.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").option("header", True).options(**_KEEP_SPACES).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV folder with a header; types are inferred unless ``schema`` is given."""
    reader = spark.read.option("header", True).options(**_KEEP_SPACES)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


@dataclass
class LoadedExtract:
    """A loaded extract: its typed rows, and the damaged records as they were delivered."""

    rows: DataFrame
    quarantined: DataFrame  # one column, ``record``
    loaded_count: int
    quarantined_count: int


def _open_pieces(lines: DataFrame) -> dict[tuple[str, int], int]:
    """The pieces of files that begin inside a record, and the piece in which that record began.

    A piece is what one task reads of a file, named by the file and its first byte. Quotes
    inside a quoted text are doubled, so a line lies inside a record exactly if the quotes
    before it are odd in number. There is at most one entry per piece (128 MB by default).
    """
    odd = (F.length("value") - F.length(F.translate("value", '"', ""))) % 2 == 1
    pieces = lines.groupBy("file", "piece").agg(F.count_if(odd).alias("odd"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("file", "piece", (F.sum("odd").over(earlier) % 2 == 1).alias("inside"),
                           F.last(F.when(F.col("odd") > 0, F.col("piece")), ignorenulls=True).over(earlier).alias("begun"))
    return {(row.file, row.piece): row.begun for row in pieces.where("inside").toLocalIterator()}


class _Piece:
    """Puts the lines of one piece of a file together into records."""

    def __init__(self, file: str | None = None, first_byte: int = 0, begun: int | None = None) -> None:
        self.place = file, first_byte
        self.begun = begun  # where the open record began, if in an earlier piece
        self.open = begun is not None
        self.header = first_byte == 0
        self.lines: list[str] = []

    def add(self, line: str) -> Iterator[tuple]:
        self.lines.append(line)
        self.open ^= line.count('"') % 2 == 1
        if not self.open:
            if self.begun is not None:
                yield from self.rest()
            elif not self.header:
                yield None, None, None, "\n".join(self.lines)
            self.header, self.begun, self.lines = False, None, []

    def rest(self) -> Iterator[tuple]:
        """The part of a record that goes on in another piece, with its place in that record."""
        if self.lines:
            yield *self.place, self.place[1] if self.begun is None else self.begun, "\n".join(self.lines)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files with a header line, as delivered, in a column ``record``.

    A record can span lines and still its file is read by many tasks: each knows from the
    quotes before its piece whether it starts inside a record. Only the few records that
    cross from one piece into the next are brought together by a shuffle.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"), "value")
    begun = _open_pieces(lines)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = _Piece()

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

        for batch in batches:
            rows = []
            for file, first_byte, line in zip(*(column.to_pylist() for column in batch.columns)):
                if (file, first_byte) != piece.place:
                    rows += piece.rest()
                    piece = _Piece(file, first_byte, begun.get((file, first_byte)))
                rows += piece.add(line)
            yield packed(rows)
        yield packed(list(piece.rest()))

    names, kinds = ["file", "piece", "begun", "record"], [pa.string(), pa.int64(), pa.int64(), pa.string()]
    records = lines.mapInArrow(join, "file string, piece bigint, begun bigint, record string")
    parts = F.array_sort(F.collect_list(F.struct("piece", "record"))).alias("parts")
    crossing = records.where("file is not null").groupBy("file", "begun").agg(parts)
    return records.where("file is null").select("record").unionByName(crossing.select(F.array_join("parts.record", "\n").alias("record")))


def load_extract(spark: SparkSession, path: str, schema: T.StructType, out_path: str) -> LoadedExtract:
    """Load a delivered CSV extract into a typed table below ``out_path``, a new folder.

    Records may span lines. Text is quoted, with quotes doubled, so that an empty text
    (``""``) is told from a missing one (nothing between two commas). A record with too few
    or too many fields, or with a field that isn't of its declared type, is set aside with
    its original text. A file of any size is parsed by many tasks.
    """
    kinds = T.StructType([*schema.fields, T.StructField("_record", T.StringType())])
    options = {"multiLine": "true", "escape": '"', "nullValue": _MISSING, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_record",
               **{name: str(value).lower() for name, value in _KEEP_SPACES.items()}}
    parsed = csv_records(spark, path).where("record != ''").select(F.from_csv("record", kinds.simpleString(), options).alias("found")).select("found.*")
    parsed.withColumn("_damaged", F.col("_record").isNotNull()).write.partitionBy("_damaged").parquet(out_path)
    stored = spark.read.schema(kinds.add("_damaged", T.BooleanType())).parquet(out_path)
    rows, quarantined = stored.where("not _damaged"), stored.where("_damaged")
    found = LoadedExtract(rows.select(*schema.names), quarantined.select(F.col("_record").alias("record")),
                          rows.count(), quarantined.count())
    log.info("%s: %d records loaded, %d quarantined", path, found.loaded_count, found.quarantined_count)
    return found
