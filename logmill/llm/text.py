"""Running a plain function over whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Lower-cases A-Z only: multi-byte UTF-8 letters stay as they are.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Also turns ASCII other than letters and digits into spaces.
ALPHANUMERIC = bytes(LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

ARROW_ROWS = 1000


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text; empty for NULL."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task works out for one of them stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Send ARROW_ROWS rows at a time to Python unless the session names another number than Spark's own.

    Spark counts rows, not bytes, and 10,000 whole texts may take hundreds of MB in the JVM and in Python each.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, ARROW_ROWS)


def map_texts(docs: DataFrame, text: str, results: T.StructType, rate: Callable[..., tuple],
              also: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the columns ``results``, which ``rate`` works out from each whole text and the columns ``also``.

    Columns of ``docs`` with the same names are replaced. Rows pass through in Arrow batches, so a
    task holds one of them at a time.
    """
    use_small_arrow_batches(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name not in results.names]
    frame = docs.select(*[_quoted(f.name) for f in kept])
    names = [f.name for f in kept]
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in results.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            others = [batch.column(names.index(c)).to_pylist() for c in also]
            rated = [rate(value.as_py(), *more) for value, *more in zip(batch.column(names.index(text)), *others)]
            made = [pa.array([r[i] for r in rated], arrow.field(i).type) for i in range(len(arrow))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*names, *arrow.names])

    return frame.mapInArrow(run, T.StructType(kept + results.fields))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
