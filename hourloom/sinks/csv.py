"""Writing UTF-8 CSV with a header, as one sorted dataset or as one output per unit."""

from collections.abc import Callable, Sequence
from datetime import timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col

from hourloom import storage
from hourloom.functions.times import UTC, time_text
from hourloom.functions.values import format_decimal
from hourloom.operators.columns import get_floating_point_columns
from hourloom.sinks.layout import cluster_by_partition, observe_row_count
from hourloom.sinks.unit_files import unit_texts, write_in_tasks

# RFC 4180 quoting with text kept verbatim. The row limit keeps files small enough to be read by
# one task each, as files with quoted line breaks must be.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 2_000_000,
}


def _get_write_options(compressed: bool) -> dict:
    return WRITE_OPTIONS | ({"compression": "gzip"} if compressed else {})


def format_for_csv(
    rows: DataFrame, zone: timezone, decimals: int | None = None
) -> DataFrame:
    """Spell instants as times in `zone` and, if asked, numbers with fixed `decimals`."""
    texts = {
        name: time_text(name, zone) for name, kind in rows.dtypes if kind == "timestamp"
    }
    if decimals is not None:
        texts |= {
            name: format_decimal(col(name), decimals)
            for name in get_floating_point_columns(rows)
        }
    return rows.withColumns(texts)


def write_csv(
    rows: DataFrame,
    path: str,
    order_by: Sequence[str] = (),
    zone: timezone = UTC,
    decimals: int | None = None,
    byte_order_mark: bool = False,
    compressed: bool = False,
) -> int:
    """Publish `rows` as the newest edition of the dataset `path`, and return their number.

    With `order_by`, the part files read in name order are sorted, with nulls last. With
    `byte_order_mark` every file starts with one, by which spreadsheets recognise UTF-8. With
    `compressed` the files are gzip CSV.
    """
    if order_by:
        # The hash lets the border between two parts fall inside a long stretch of equal keys.
        order = [asc_nulls_last(name) for name in order_by]
        rows = rows.repartitionByRange(
            *order, F.hash(*rows.columns)
        ).sortWithinPartitions(*order)
    rows, n_rows = observe_row_count(format_for_csv(rows, zone, decimals))
    if byte_order_mark:
        rows = rows.toDF(f"\ufeff{rows.columns[0]}", *rows.columns[1:])
    with storage.create_version(rows.sparkSession, path) as folder:
        rows.write.options(**_get_write_options(compressed)).csv(folder)
    return n_rows()


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    unit: Sequence[str],
    arranged: Callable[[DataFrame], DataFrame],
    compressed: bool = False,
) -> int:
    """Write the folder of every value of `unit` that has rows, and return the number of rows.

    `arranged` spells rows and sorts their partitions by `unit`. All rows are staged before any unit
    changes, and each unit changes at once, so a stop leaves no unit half-written.
    """
    options = _get_write_options(compressed)

    def overwrite(lines: DataFrame) -> None:
        writer = lines.write.partitionBy(*unit).options(**options)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").csv(path)

    if not storage.is_mounted(rows.sparkSession, path):
        lines, n_lines = observe_row_count(arranged(rows))
        overwrite(lines)
        return n_lines()
    n_rows, left = write_in_tasks(arranged(rows), path, unit, options)
    if left is not None:
        overwrite(
            arranged(
                rows.join(left, array(*unit_texts(unit)) == left.unit, "left_semi")
            )
        )
    return n_rows


def write_partitioned_csv(
    rows: DataFrame, path: str, unit: Sequence[str], order_by: str, zone: timezone = UTC
) -> int:
    """Write one folder of CSV per value of `unit`, and return the number of rows.

    Only units that have rows are written; all other folders stay untouched.
    """
    return overwrite_partitions(
        rows,
        path,
        unit,
        lambda part: format_for_csv(cluster_by_partition(part, unit, [order_by]), zone),
    )
