"""Append-only outputs with one `load_no=N/batch_id=B` folder per load, numbered from 1 without gaps."""

import bisect
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from hourloom import storage

# A stream only replays its last batch, so only the most recent loads are checked for a batch id.
_REPLAYABLE_LOADS = 4


def format_load_folder(load_no: int) -> str:
    """Return the folder name for a load."""
    return storage.format_numbered_folder("load_no", load_no)


def find_last_load_number(spark: SparkSession, path: str) -> int:
    """Return the latest load number, or 0, using binary search to avoid a directory listing."""

    def is_missing(load_no: int) -> bool:
        return not storage.exists(spark, f"{path}/{format_load_folder(load_no)}")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect.bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
        )
        - 1
    )


def format_batch_folder(batch_id: str) -> str:
    """Validate `batch_id` and return its folder name."""
    if not re.fullmatch(r"[\w.-]+", batch_id):
        raise ValueError(
            f"a batch id holds only letters, digits, '_', '.' and '-': {batch_id!r}"
        )
    return f"batch_id={batch_id}"


def has_batch(spark: SparkSession, path: str, batch_id: str) -> bool:
    """Return whether a recent load was published with `batch_id`."""
    last_load_no = find_last_load_number(spark, path)
    return any(
        storage.exists(
            spark,
            f"{path}/{format_load_folder(load_no)}/{format_batch_folder(batch_id)}",
        )
        for load_no in range(last_load_no, max(0, last_load_no - _REPLAYABLE_LOADS), -1)
    )


@contextmanager
def new_load(spark: SparkSession, path: str, batch_id: str) -> Iterator[str]:
    """Yield a staging folder that is published as the next load of `path` on success."""
    target = f"{path}/{format_load_folder(find_last_load_number(spark, path) + 1)}"
    with storage.Staging(spark, path) as staging:
        yield f"{staging.folder}/{format_batch_folder(batch_id)}"
        staging.publish(target)
