"""Helpers for text columns and for applying Python functions to them as Arrow UDFs."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hourloom.session import configured

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# At one byte per key, this caps the Bloom filter at 16 MB.
_MAX_BLOOM_FILTER_KEYS = 16 << 20


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def document_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a document `key` that handles null and duplicate ids. Keys sort by id, nulls last."""
    key = struct(isnull(id_column), id_column, xxhash64(text_column))
    # Match the exact type of a materialised key, so joins need no cast and preserve partitioning.
    id_type = docs.select(id_column).dtypes[0][1]
    return key.cast(f"struct<no_id: boolean, id: {id_type}, text_hash: long>").alias(
        "key"
    )


def runtime_bloom_filter(keys_df: DataFrame) -> AbstractContextManager[None]:
    """Configure Spark's runtime Bloom filter for joins with the materialised table `keys_df`.

    The filter drops most unmatched rows before the shuffle, but Spark only injects it if `keys_df`
    has a filter predicate. Above `_MAX_BLOOM_FILTER_KEYS` keys it is disabled and all rows are
    shuffled, with the same result.
    """
    n_keys = max(1, keys_df.count())
    settings = {
        "enabled": n_keys <= _MAX_BLOOM_FILTER_KEYS,
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": "1t",
        **dict.fromkeys(["expectedNumItems", "maxNumItems"], n_keys),
        **dict.fromkeys(["numBits", "maxNumBits"], 8 * n_keys),
    }
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    return configured(
        keys_df.sparkSession, {f"{prefix}.{k}": str(v) for k, v in settings.items()}
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Text processing uses many times the input size in memory, so Spark's default is far too large.
    """
    if not spark.conf.get(_ARROW_BATCH_BYTES_CONF, None):
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def make_batch_udf(
    factory: Callable[[], Callable[[pa.Array], Sequence]], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that calls `factory` once per task and applies its result to each batch."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = factory()
        for texts in batches:
            yield pa.array(batch_func(texts), arrow_type)

    return process_batches


def make_text_udf(func: Callable, return_type: str) -> Callable[[Column], Column]:
    """Create a UDF of type `return_type` that applies `func` to each string or binary value."""
    return make_batch_udf(
        lambda: lambda texts: list(map(func, texts.to_pylist())), return_type
    )
