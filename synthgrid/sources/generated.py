"""Generated readings as a source that batch and streaming jobs read directly, without files.

``numbered_rows`` plans ranges of row numbers, in any number of partitions; a stream takes them in steps and keeps its
place in the checkpoint.  All other columns are drawn from the row number by Spark, so a row is always the same.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from synthgrid.functions import draws
from synthgrid.operators import sampling
from synthgrid.plans.readings import reading_columns

COLUMNS = ["row_no", "read_dttm", "mtr_config_id", "mtr_id_nbr", "read_seq", "reg_reading", "read_type_flg", "uom_cd",
           "reader_rem_cd"]
_BATCH_ROWS = 100_000


class _Rows(InputPartition):
    def __init__(self, first: int, end: int) -> None:
        super().__init__((first, end))


def _ranges(first: int, end: int, parts: int) -> list[InputPartition]:
    """``first`` to ``end`` in at most ``parts`` even ranges."""
    size = max(1, -(-(end - first) // parts))
    return [_Rows(low, min(low + size, end)) for low in range(first, end, size)] or [_Rows(first, first)]


def _numbers(partition: InputPartition) -> Iterator[pa.RecordBatch]:
    first, end = partition.value
    for low in range(first, end, _BATCH_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(range(low, min(low + _BATCH_ROWS, end)), pa.int64())], names=["row_no"])


class _Reader(DataSourceReader):
    def __init__(self, rows: int, parts: int) -> None:
        self.rows, self.parts = rows, parts

    def partitions(self) -> Sequence[InputPartition]:
        return _ranges(0, self.rows, self.parts)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _numbers(partition)


class _StreamReader(DataSourceStreamReader):
    """Offers the next ``step`` rows after the last planned ones; a restarted query plans its last step first."""

    def __init__(self, rows: int, parts: int, step: int) -> None:
        self.rows, self.parts, self.step, self.planned = rows, parts, step, 0

    def initialOffset(self) -> dict:
        return {"row_no": 0}

    def latestOffset(self) -> dict:
        return {"row_no": min(self.rows, self.planned + self.step)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        self.planned = max(self.planned, end["row_no"])
        return _ranges(start["row_no"], end["row_no"], self.parts)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _numbers(partition)

    def commit(self, end: dict) -> None:
        self.planned = max(self.planned, end["row_no"])


class NumberedRows(DataSource):
    """Rows 0 to ``rows`` - 1.  Options: ``rows``, ``partitions`` (8), and ``step``, a stream's rows a micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "numbered_rows"

    def schema(self) -> str:
        return "row_no bigint"

    def _option(self, name: str, otherwise: int) -> int:
        number = int(self.options.get(name, otherwise))
        if number < (name != "rows"):
            raise ValueError(f"{name} is too small: {number}")
        return number

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self._option("rows", 0), self._option("partitions", 8))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self._option("rows", 0), self._option("partitions", 8), self._option("step", 100_000))


def readings_source(spark: SparkSession, register: DataFrame, rows: int, *, seed: int, start="2026-04-01", end="2026-04-02",
                    partitions: int = 8, stream_step: int | None = None) -> DataFrame:
    """``rows`` generated readings of the register's meters, as a table or, with ``stream_step``, as a stream.

    A reading depends on the seed, its ``row_no``, the window and the register alone.  An empty register is an error.
    """
    if rows < 0:
        raise ValueError(f"row count must be >= 0, got {rows}")
    spark.dataSource.register(NumberedRows)
    reader = spark.read if stream_step is None else spark.readStream.option("step", stream_step)
    numbered = reader.format("numbered_rows").option("rows", rows).option("partitions", partitions).load()
    key = F.col("row_no")
    drawn = numbered.select("row_no", *reading_columns(seed, key, draws.draw_timestamp(seed, "read_dttm", key, start, end)))
    if not rows:
        return drawn.withColumn("mtr_id_nbr", F.lit(None).cast("string")).select(*COLUMNS)
    return sampling.sample_foreign_key(drawn, register, "meter_id_nbr", "mtr_id_nbr", key="row_no", seed=seed).select(*COLUMNS)
