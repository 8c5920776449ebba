"""Column expressions for document text."""

from collections.abc import Callable
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from stargauge.llm.kernels.ragged import SLICE_BYTES, map_slices
from stargauge.session import temporary_defaults

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# Arrow batches are held off-heap in both the JVM and Python, so Spark's default batch size would
# cause memory pressure on small executors.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}


def sanitized_text() -> Column:
    """Return ``text`` as all operators read it: null as empty, invalid UTF-8 as U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def text_key() -> Column:
    """Return a 64-bit hash to shuffle in place of the text. Exact duplicates share a key."""
    return F.xxhash64(sanitized_text())


def words(text: Column) -> Column:
    """Split text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regex pattern in the text."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Otherwise Spark re-evaluates it for every element when an array function's lambda references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at ``SLICE_BYTES``, unless the session already sets a limit."""
    return temporary_defaults(spark, SMALL_BATCH_CONF)


def apply_text_kernel(
    kernel: Callable[..., pa.Array], result_type: str, *extra_columns: Column | str
) -> Column:
    """Run ``kernel`` as an Arrow UDF on the full sanitized text and any ``extra_columns``."""

    def apply(*columns: pa.Array) -> pa.Array:
        return map_slices(kernel, *columns)

    return F.arrow_udf(apply, result_type)(sanitized_text(), *extra_columns)
