"""String expressions for slugs, line splitting and JSON validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    concat,
    from_json,
    get,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring,
    substring_index,
    when,
)

# File system limit on name length, and the characters Spark percent-encodes (e.g. '%2F') in names.
_MAX_NAME_BYTES = 255
_PARTITION_ESCAPE_PATTERN = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""

# By default, Spark's parser accepts these two extensions, which are not valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def slugify(text: Column) -> Column:
    """Lower-case `text` and join its runs of Unicode letters and numbers with '_'."""
    return btrim(regexp_replace(lower(text), r"[^\p{L}\p{N}]+", "_"), lit("_"))


def truncate_partition_value(value: Column, column: str) -> Column:
    """Truncate a partition value if `<column>=<value>` would exceed the directory name limit."""
    n_escapes = regexp_count(value, lit(_PARTITION_ESCAPE_PATTERN))
    max_bytes = _MAX_NAME_BYTES - len(f"{column}=".encode()) - 2 * n_escapes
    prefix = substring(value.cast("binary"), 1, greatest(max_bytes, lit(1))).cast(
        "string"
    )
    truncated = rtrim(make_valid_utf8(prefix), lit("\ufffd"))
    return when(octet_length(value) <= max_bytes, value).otherwise(truncated)


def first_line(content: Column | str) -> Column:
    """Return the first line of a file, without the byte-order mark or line ending."""
    return regexp_replace(substring_index(content, "\n", 1), r"\A\uFEFF|\r\z", "")


def lines_after_first(content: Column | str) -> Column:
    """Return an array of a file's non-empty lines after the first. Supports LF and CRLF."""
    header_and_body = split(replace(content, lit("\r\n"), lit("\n")), "\n", 2)
    return array_remove(split(get(header_and_body, 1), "\n"), "")


def is_json(body: Column | str) -> Column:
    """Check that `body` is one strict JSON value; false if null, truncated or has trailing data."""
    # Spark's JSON functions stop after the first value. Wrapping in an array forces a full parse.
    values = from_json(
        concat(lit("["), body, lit(',"end"]')), "ARRAY<STRING>", STRICT_JSON_OPTIONS
    )
    return F.slice(values, 2, 2).eqNullSafe(array(lit("end")))
