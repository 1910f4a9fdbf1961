"""CSV sources and sinks that round-trip text exactly.

Spark's CSV defaults lose information: the writer trims edge spaces, a quoted
empty field reads back as null, and timestamps keep milliseconds only.  The
options here keep nulls and empty text apart, keep edge spaces, follow RFC 4180
quote doubling and write microsecond, zone-free timestamps.
"""

from __future__ import annotations

import glob
import os
import shutil
import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from synthgrid.functions.draws import int_div
from synthgrid.operators.indexing import row_index_with_count

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Read-side null marker, new in every process and so in no file: unquoted empty
# fields map to it (and so to null) while a quoted empty field stays empty text.
_NULL_SENTINEL = f"null-{uuid.uuid4().hex}"
# Text may hold line breaks, so one task reads back a whole file; this bounds the files.
RECORDS_PER_FILE = 1_000_000
# Rows of a large file that one task sorts or renders, and bytes of it that one task puts in place.
RECORDS_PER_PIECE = 250_000
BLOCK_BYTES = 32 << 20

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def _reader(spark: SparkSession, **extra):
    reader = spark.read
    for k, v in {**READ_OPTIONS, **extra}.items():
        reader = reader.option(k, v)
    return reader


def _require_files(df: DataFrame, folder: str, pattern: str) -> DataFrame:
    if not df.inputFiles():
        raise FileNotFoundError(f"no {pattern} file directly inside {folder}")
    return df


INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def csv_scan_inferred(spark: SparkSession, folder: str, *, pattern: str = "*.csv",
                      widen: Sequence[str] = ()) -> DataFrame:
    """Read the CSV files directly inside ``folder`` with a header and inferred types.

    Inference looks at all records in one aggregation pass: a column whose
    non-null values are all integers becomes ``int`` when every value fits 32
    bits, else ``bigint`` (when all fit 64 bits); every other column stays
    text.  Integer columns lose leading zeros, as a plain inferred read does;
    an empty field is null.  Columns named in ``widen`` are cast to ``bigint``
    afterwards (a 64-bit key).  Subfolders and files not matching ``pattern``
    are ignored.
    """
    raw = _reader(spark, pathGlobFilter=pattern).csv(folder)
    _require_files(raw, folder, pattern)
    checks = []
    for i, c in enumerate(raw.columns):
        col = F.col(f"`{c}`")
        checks += [
            F.count(col).alias(f"n{i}"),
            F.bool_and(col.isNull() | col.rlike(INTEGER_TEXT)).alias(f"int{i}"),
            F.bool_and(col.isNull() | col.try_cast("int").isNotNull()).alias(f"i32_{i}"),
            F.bool_and(col.isNull() | col.try_cast("bigint").isNotNull()).alias(f"i64_{i}"),
        ]
    found = raw.agg(*checks).first()
    columns = []
    for i, c in enumerate(raw.columns):
        col = F.col(f"`{c}`")
        kind = "string"
        if found[f"n{i}"] and found[f"int{i}"]:
            kind = "int" if found[f"i32_{i}"] else "bigint" if found[f"i64_{i}"] else "string"
        if c in widen and kind != "string":
            kind = "bigint"
        columns.append(col.cast(kind).alias(c) if kind != "string" else col)
    return raw.select(*columns)


def csv_scan_directory(spark: SparkSession, folder: str, schema: T.StructType | str, *,
                       pattern: str = "*.csv") -> DataFrame:
    """Read every CSV file directly inside ``folder`` with a declared schema.

    Codes stay text, so leading zeros survive.  An unquoted empty field is
    null, a quoted field keeps its text exactly (empty and edge spaces
    included).  Other files and subfolders are ignored; a folder without a
    matching file is an error.
    """
    df = _reader(spark, pathGlobFilter=pattern, nullValue=_NULL_SENTINEL).schema(schema).csv(folder)
    return _require_files(df, folder, pattern)


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """Read back a folder written by the sinks below (recursing into shard folders), line breaks in text included."""
    return _reader(spark, nullValue=_NULL_SENTINEL, recursiveFileLookup="true", multiLine="true", lineSep="\n",
                   pathGlobFilter="*.csv").schema(schema).csv(folder)


def read_sharded_csv(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """Read back the large files of the sharded sink, for tables of two or more columns.

    Many tasks share a file where each record is one line.  One pass over the
    lines finds out: a record with a line break in its text has a line with an
    odd number of quotes.  Then one task has to read each file from its start.
    """
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv")
    broken = (F.regexp_count("value", F.lit('"')) % 2 == 1) | F.col("value").contains("\r")
    if lines.agg(F.bool_or(broken)).first()[0]:
        return read_csv_folder(spark, folder, schema)
    return _reader(spark, nullValue=_NULL_SENTINEL, recursiveFileLookup="true", lineSep="\n",
                   pathGlobFilter="*.csv").schema(schema).csv(folder)


def _writer(df: DataFrame):
    writer = df.write.mode("overwrite")
    for k, v in WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    return writer


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with headers, ``RECORDS_PER_FILE`` rows at most in each, overwriting ``path``."""
    _writer(df).option("maxRecordsPerFile", RECORDS_PER_FILE).csv(path)


def csv_sink_single(df: DataFrame, path: str, order_by: Sequence[Column | str]) -> None:
    """Overwrite ``path`` with one CSV part file, with header, rows in ``order_by`` order.

    One task writes the file, so it also sorts, spilling to disk where needed.
    """
    _writer(df.repartition(1).sortWithinPartitions(*order_by)).csv(path)


def _blocks(target: str, sources: Sequence[str]) -> list[tuple[str, int, list[tuple[str, int, int]]]]:
    """Cut ``target``, the ``sources`` end to end, into blocks: (target, start, [(source, offset, length)])."""
    blocks, at = {}, 0
    for source in sources:
        offset, size = 0, os.path.getsize(source)
        while offset < size:
            length = min(size - offset, BLOCK_BYTES - at % BLOCK_BYTES)
            blocks.setdefault(at - at % BLOCK_BYTES, []).append((source, offset, length))
            offset, at = offset + length, at + length
    return [(target, start, parts) for start, parts in blocks.items()]


def _fill_block(block: tuple[str, int, list[tuple[str, int, int]]]) -> None:
    """Copy one block into its place; a repeated attempt writes the same bytes again."""
    target, start, parts = block
    with open(target, "r+b") as out:
        out.seek(start)
        for source, offset, length in parts:
            with open(source, "rb") as piece:
                piece.seek(offset)
                while length:
                    data = piece.read(min(length, 1 << 20))
                    if not data:
                        raise EOFError(f"{source} is shorter than it was")
                    out.write(data)
                    length -= len(data)


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a plain folder name if it lies on a mounted file system, else None."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(folder).toUri().getPath() if files.getUri().getScheme() == "file" else None


def _write_in_pieces(rows: DataFrame, path: str, folder: str, files: int, pieces: int) -> None:
    """Write each shard as one file that many tasks fill.

    ``rows`` hold ``_piece`` and ``_ix`` besides the written columns; shard i is
    made of the pieces from i * pieces on.  Spark renders each piece as a CSV file
    of its own; then tasks copy these, block by block, to their places in the shards.
    Until the pieces are removed at the end, the rows take their room twice.
    """
    spark = rows.sparkSession
    header = spark.createDataFrame([], rows.drop("_piece", "_ix").schema).coalesce(1)
    _writer(header).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(path)
    [header_file] = glob.glob(os.path.join(glob.escape(folder), "part-*.csv"))
    staged = f"_pieces-{uuid.uuid4().hex}"
    out = rows.repartitionById(files * pieces, F.col("_piece")).sortWithinPartitions("_piece", "_ix").drop("_ix")
    _writer(out).option("header", "false").partitionBy("_piece").csv(f"{path}/{staged}")
    blocks = []
    for shard in range(files):
        target = os.path.join(folder, f"shard={shard:05d}", "part-00000.csv")
        os.makedirs(os.path.dirname(target))
        open(target, "xb").close()
        parts = [glob.glob(os.path.join(glob.escape(folder), staged, f"_piece={piece}", "part-*.csv"))
                 for piece in range(shard * pieces, (shard + 1) * pieces)]
        blocks += _blocks(target, [header_file, *(name for names in parts for name in sorted(names))])
    spark.sparkContext.parallelize(blocks, len(blocks)).foreach(_fill_block)
    shutil.rmtree(os.path.join(folder, staged))
    os.remove(header_file)
    open(os.path.join(folder, "_SUCCESS"), "xb").close()


def csv_sink_sharded(df: DataFrame, path: str, *, files: int, order_by: Sequence[Column | str],
                     exact: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` sorted into ``files`` CSV files whose name order continues one global order.

    Exact mode numbers the rows with a parallel row index and cuts the order
    into shards of ceil/floor(N/files) rows; each shard becomes folder
    ``shard=NNNNN`` holding one file; a shard without rows holds a header only.
    On a mounted file system many tasks fill each file; HDFS and object stores
    take a file from one writer only, so there one task writes each file.
    Otherwise rows are range-partitioned
    into at most ``files`` sorted part files.  Returns the written frame's
    shard assignment as ``(shard, <columns>)`` for reporting.  ``columns``
    limits the written columns (helper columns may still order the rows).
    """
    if files < 1:
        raise ValueError(f"files must be >= 1, got {files}")
    columns = list(columns) if columns else df.columns
    if not exact:
        ranged = df.repartitionByRange(files, *order_by).sortWithinPartitions(*order_by)
        _writer(ranged.select(*columns)).csv(path)
        return ranged.select(F.spark_partition_id().alias("shard"), *columns)
    # More rows are sorted by more tasks, not by larger ones.
    partitions = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // RECORDS_PER_PIECE)
    indexed, total = row_index_with_count(df, order_by, "_ix", partitions=partitions)
    base, extra = divmod(total, files)
    big = extra * (base + 1)
    shard = F.when(F.col("_ix") < big, int_div(F.col("_ix"), base + 1)).otherwise(
        F.lit(extra) + int_div(F.col("_ix") - big, max(base, 1))
    )
    sharded = indexed.withColumn("shard", shard.cast("int"))
    folder = _mounted_folder(df.sparkSession, path)
    if folder:
        pieces = base // RECORDS_PER_PIECE + 1
        place = F.when(F.col("_ix") < big, F.col("_ix") % (base + 1)).otherwise((F.col("_ix") - big) % max(base, 1))
        piece = shard * pieces + int_div(place, RECORDS_PER_PIECE)
        rows = indexed.select(piece.cast("int").alias("_piece"), "_ix", *columns)
        _write_in_pieces(rows, path, folder, files, pieces)
        return sharded.select("shard", *columns)
    labelled = sharded.withColumn("_shard_dir", F.format_string("%05d", F.col("shard")))
    out = (
        labelled.repartition(files, "_shard_dir")
        .sortWithinPartitions("_shard_dir", "_ix")
        .select("_shard_dir", *columns)
    )
    _writer(out.withColumnRenamed("_shard_dir", "shard")).partitionBy("shard").csv(path)
    for empty in range(min(total, files), files):
        csv_sink_single(df.sparkSession.createDataFrame([], df.select(*columns).schema),
                        f"{path}/shard={empty:05d}", columns[:1])
    return sharded.select("shard", *columns)


def shard_report(spark: SparkSession, path: str, schema: T.StructType | str, files: int) -> DataFrame:
    """One row for each of the ``files`` shards: row count and the first and last (read_dttm, reading_id).

    First and last follow the file order, which is the global order the
    sharded sink wrote: read_dttm with nulls first, then reading_id.
    """
    rows = read_sharded_csv(spark, path, schema).withColumn("_file", F.input_file_name())
    order = F.struct(F.col("read_dttm").isNotNull(), F.col("read_dttm"), F.col("reading_id"))
    edge = F.struct(F.col("read_dttm"), F.col("reading_id"))
    per_file = rows.groupBy("_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min_by(edge, order).alias("_first"),
        F.max_by(edge, order).alias("_last"),
    )
    per_file = per_file.withColumn("shard", F.regexp_extract("_file", r"shard=([0-9]+)", 1).cast("int"))
    return spark.range(files).select(F.col("id").cast("int").alias("shard")).join(per_file, "shard", "left").select(
        "shard",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.col("_first.read_dttm").alias("first_read_dttm"), F.col("_first.reading_id").alias("first_reading_id"),
        F.col("_last.read_dttm").alias("last_read_dttm"), F.col("_last.reading_id").alias("last_reading_id"),
    )
