"""Formatting pairs of a chosen and a rejected conversation for preference training.

Everything here is a built-in expression; no Python runs in tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from hourloom.operators.lookup import join_summary

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, end: int>>)"


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written, and whose turns are learnt. The default is ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learnt_role: str = "assistant"

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def _written(self, turn: Column) -> Column:
        return concat(self._header(turn), turn["text"], lit(self.after_text))

    def render(self, turns: Column) -> Column:
        """Write an array of turns as one text."""
        return array_join(transform(turns, lambda turn: self._written(turn)), "")

    def mask(self, turns: Column) -> Column:
        """Give the ranges of characters in `render` that hold learnt texts and their end marks."""

        def extend(so_far: Column, turn: Column) -> Column:
            start = so_far["length"] + length(self._header(turn))
            end = so_far["length"] + length(self._written(turn))
            span = struct(start.alias("start"), end.alias("end"))
            longer = array_append(so_far["spans"], span)
            spans = when(turn["role"] == self.learnt_role, longer).otherwise(
                so_far["spans"]
            )
            return struct(end.alias("length"), spans.alias("spans"))

        nothing = expr(f"struct(0 AS length, {_EMPTY_SPANS_SQL} AS spans)")
        return aggregate(turns, nothing, extend)["spans"]


def _align_turns(
    chosen: DataFrame, rejected: DataFrame, id_column: str, turns_per_part: int
) -> DataFrame:
    """Gather the turns of both sides, in order, into one row per `pair` and `part`."""

    def turns(rows: DataFrame, side: str) -> DataFrame:
        return rows.filter(col(id_column).isNotNull()).select(
            col(id_column).alias("pair"),
            lit(side).alias("side"),
            coalesce(col("turn").cast("long"), lit(-1)).alias("turn"),
            coalesce("role", lit("unknown")).alias("role"),
            coalesce("text", lit("")).alias("text"),
        )

    def gathered(side: str) -> Column:
        said = "collect_set(struct(turn, struct(role, text) AS said))"
        return expr(f"sort_array({said} FILTER (WHERE side = '{side}')).said AS {side}")

    return (
        turns(chosen, "chosen")
        .unionByName(turns(rejected, "rejected"))
        .groupBy("pair", expr(f"greatest(turn DIV {turns_per_part}, 0) AS part"))
        .agg(gathered("chosen"), gathered("rejected"))
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the turns that two conversations begin with once, and the rest of each with a mask.

    Both inputs hold the id, `turn`, `role` and `text`; conversations with the same id are a pair.
    The result has the id, `part`, `n_prompt_turns`, `prompt`, the completions `chosen` and
    `rejected`, and `chosen_mask` and `rejected_mask`. A mask lists the character ranges, with
    excluded ends, on which the loss is taken. Prompt and completion together spell a conversation.

    A pair is one row, with part 0. If its turn numbers reach `turns_per_part`, it goes on in more
    rows, so that no conversation has to fit one task; each text is then its parts in order.

    Turns are equal if their roles and whole texts are. Rows with a null id are left out. A null
    role is 'unknown', a null text is empty, and a null turn is turn -1. Repeated rows count once,
    and rows of the same turn are ordered by role, then text. Equal conversations have two empty
    completions; a missing side leaves the prompt and that completion empty. Other columns are
    ignored, and empty tables give no rows.
    """
    parts = _align_turns(chosen, rejected, id_column, turns_per_part)
    forks = parts.groupBy("pair").agg(
        expr("min(part) FILTER (WHERE chosen <> rejected) AS fork"),
        expr("max(part) AS last"),
    )
    past_fork = (
        join_summary(
            parts.select("pair", "part"), forks.filter("fork < last"), ["pair"]
        )
        .filter("part > fork")
        .select("pair", "part", "fork")
    )
    differs = "concat(zip_with(chosen, rejected, (a, b) -> NOT a <=> b), array(true))"
    split = parts.join(past_fork, ["pair", "part"], "left").withColumn(
        "n_prompt_turns",
        expr(f"IF(fork IS NULL, int(array_position({differs}, true)) - 1, 0)"),
    )
    shared = col("n_prompt_turns")
    rests = {
        side: F.slice(side, shared + 1, size(side)) for side in ("chosen", "rejected")
    }
    return split.select(
        col("pair").alias(id_column),
        "part",
        shared,
        template.render(F.slice("chosen", 1, shared)).alias("prompt"),
        *(template.render(rest).alias(side) for side, rest in rests.items()),
        *(template.mask(rest).alias(f"{side}_mask") for side, rest in rests.items()),
    )
