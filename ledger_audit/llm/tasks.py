"""Run NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledger_audit.llm.arrays import lengths_to_offsets
from ledger_audit.sources import files
from ledger_audit.sources.scratch import scratch_path

SLICE_SIZE = 1 << 20
# The JVM and Python each hold several copies of a batch, so the 64 MB default uses too much memory.
ARROW_BATCH_BYTES = 8_000_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size, unless already configured, and ship this library to executors."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on current and future executors, once per application."""
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    # If the package is not a directory, it came from an archive that Spark already distributes.
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch_path(spark, 'library')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_app_ids.add(app_id)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def text_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit("")).cast("binary")


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode the output of `text_bytes` to strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def iter_slices(values: pa.Array, max_size: int) -> Iterator[slice]:
    """Yield row slices of at most `max_size` bytes, list elements or primitive values, by type.

    Rows are never split, so a row that exceeds the limit gets its own slice.
    """
    if pa.types.is_primitive(values.type):
        offsets = np.arange(len(values) + 1)
    else:
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sliced_arrow_udf(
    func: Callable[..., pa.Array | list], result_type: str, slice_size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF that processes each batch in slices.

    Batches are split by applying `iter_slices` to the first argument. `func` must return one value
    per row, as an Arrow array or a list.
    """
    prepare_session(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        results = (
            func(*batch[rows].flatten())
            for rows in iter_slices(batch.field(0), slice_size)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    # Mark as nondeterministic to prevent filter pushdown, which would evaluate the UDF twice.
    udf = F.arrow_udf(apply, spark_type).asNondeterministic()
    return lambda *columns: udf(
        F.struct(*(c.alias(f"_{n}") for n, c in enumerate(columns)))
    )


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
