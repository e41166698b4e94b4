"""Distributed suffix array construction for a table of strings, using a difference cover.

The algorithm is DC3 of Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006). It sorts the triples at positions 1 and 2 modulo 3, recurses on their lexicographic names,
and merges in the remaining suffixes. Every sort is a range shuffle that breaks ties by position, so
duplicate suffixes do not cause partition skew. At most one string is aggregated into a single row.

Each input row has a unique long id, `string`, and `symbols`, an array of longs. Suffixes are sorted
by their first `depth` symbols, which bounds the recursion, and never cross string boundaries.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from hourloom.session import Store

SUFFIXES_PER_BLOCK = 256
# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def _ordered_collect_sql(value: str, condition: str = "true") -> str:
    return f"sort_array(collect_list(struct(at, {value})) FILTER (WHERE {condition})).{value}"


def _explode_suffixes(strings: DataFrame) -> DataFrame:
    return strings.selectExpr("*", "posexplode(symbols) AS (at, symbol)")


def _assign_positions(suffixes: DataFrame, order: list[str], store: Store) -> DataFrame:
    """Assign each suffix a contiguous, zero-based sort position (`place`) within its `list`."""
    sorted_df = suffixes.orderBy("list", *order, "string", "at")
    row_id = monotonically_increasing_id().alias("ticket")
    indexed_df = store(sorted_df.select("list", "string", "at", row_id))
    indexed_df = indexed_df.withColumn("part", shiftright("ticket", _ROW_BITS))
    # One row per list and shuffle partition regardless of input size, so it is safe to broadcast.
    partition_stats = indexed_df.groupBy("list", "part").agg(
        count("*").alias("n"), F.max("ticket").alias("last")
    )
    cum_count = F.sum("n").over(Window.partitionBy("list").orderBy("part"))
    offsets = partition_stats.select(
        "list", "part", (cum_count - 1 - col("last")).alias("shift")
    )
    return indexed_df.join(broadcast(offsets), ["list", "part"]).selectExpr(
        "list", "string", "at", "ticket + shift AS place"
    )


def _build_reduced_strings(triples: DataFrame, store: Store) -> DataFrame:
    """Encode each string as its triple names at 1 modulo 3, a separator, then those at 2."""
    sample = triples.filter("at % 3 > 0")
    names = sample.select("triple").distinct().orderBy("triple")
    names = store(names.withColumn("name", monotonically_increasing_id()))
    mod1_sql, mod2_sql = (
        _ordered_collect_sql("name", f"at % 3 = {residue}") for residue in (1, 2)
    )
    return (
        sample.join(names, "triple")
        .groupBy("string")
        .agg(expr(f"concat({mod1_sql}, array(-1L), {mod2_sql}) AS symbols"))
    )


def _merge_suffix_ranks(
    strings: DataFrame, reduced_ranks: DataFrame, store: Store
) -> DataFrame:
    """Rank all suffixes, given the ranks of the sampled ones.

    No single sort key covers all three residue classes, but each pair of classes has one. A
    suffix's rank is therefore the sum of its positions in the two pairwise merges that include its
    class, minus its position within its own class.
    """

    def rank_sql(offset: int) -> str:
        pos = f"(at + {offset})"
        index = f"{pos} DIV 3 + IF({pos} % 3 = 1, 0, (size(symbols) + 1) DIV 3 + 1)"
        return f"IF({pos} < size(symbols), get(ranks, int({index})), NULL)"

    key0 = f"{rank_sql(0)}, 0L, 0L"
    key1 = f"symbol, {rank_sql(1)}, 0L"
    key2 = f"symbol, get(symbols, at + 1), {rank_sql(2)}"
    sort_keys = {"01": key1, "02": key2, "12": key0, "0": key1, "1": key0, "2": key0}
    stack_args = ", ".join(
        f"'{residues}', {key}" for residues, key in sort_keys.items()
    )
    ranks = reduced_ranks.groupBy("string").agg(
        expr(f"{_ordered_collect_sql('rank')} AS ranks")
    )
    entries = (
        _explode_suffixes(store(strings.join(ranks, "string", "left")))
        .selectExpr(
            "string", "at", f"stack({len(sort_keys)}, {stack_args}) AS (list, a, b, c)"
        )
        .filter("contains(list, string(at % 3))")
    )
    return (
        _assign_positions(entries, ["a", "b", "c"], store)
        .groupBy("string", "at")
        .agg(expr("sum(IF(length(list) = 2, place, -place)) AS rank"))
    )


def _rank_suffixes(strings: DataFrame, depth: int, store: Store) -> DataFrame:
    """Assign each suffix a `rank` consistent with the sort order of its first `depth` symbols."""
    triples = _explode_suffixes(strings).selectExpr(
        "string", "at", "slice(symbols, at + 1, 3) AS triple"
    )
    if depth <= 3:
        sorted_df = triples.orderBy("triple", "string", "at")
        return sorted_df.select(
            "string", "at", monotonically_increasing_id().alias("rank")
        )
    reduced = store(_build_reduced_strings(triples, store))
    return _merge_suffix_ranks(
        strings, _rank_suffixes(reduced, math.ceil(depth / 3), store), store
    )


def build_suffix_array(strings: DataFrame, depth: int, store: Store) -> DataFrame:
    """Return each suffix's zero-based sort position, `place`, keyed by `string` and offset `at`."""
    ranks = _rank_suffixes(strings.select("string", "symbols"), depth, store)
    return _assign_positions(
        ranks.withColumn("list", lit("all")), ["rank"], store
    ).drop("list")


def find_adjacent_matches(strings: DataFrame, depth: int, store: Store) -> DataFrame:
    """Find adjacent suffix array entries with a common prefix, and emit a row for each of the two.

    The columns are `string`, `at`, `common` (the length of the common prefix, up to `depth`) and
    `extends_left` (whether the symbols preceding the two suffixes also match).
    """
    block_size = SUFFIXES_PER_BLOCK
    suffixes = (
        build_suffix_array(strings, depth, store)
        .join(strings, "string")
        .selectExpr(
            "place",
            f"struct(string, at, slice(symbols, at + 1, {depth}) AS prefix,"
            " get(symbols, at - 1) AS before) AS one",
            # Overlap blocks by one suffix so that pairs spanning a block boundary are compared.
            f"explode(sequence((place - 1) DIV {block_size}, place DIV {block_size})) AS block",
        )
    )
    mismatch_sql = (
        "concat(zip_with(one.prefix, other.prefix, (a, b) -> NOT a <=> b), array(true))"
    )
    return (
        suffixes.withColumn(
            "other", expr("lead(one) OVER (PARTITION BY block ORDER BY place)")
        )
        .filter("one.prefix[0] = other.prefix[0]")
        .withColumn("common", expr(f"int(array_position({mismatch_sql}, true)) - 1"))
        .selectExpr(
            "stack(2, one.string, one.at, other.string, other.at) AS (string, at)",
            "common",
            "(one.before = other.before) IS TRUE AS extends_left",
        )
    )
