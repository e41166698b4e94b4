"""Tests for preference formatting using synthetic conversations and hand-written expected output."""

from hourloom.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, get_physical_plan

SHORT_TEMPLATE = ChatTemplate("<", ">", ";", learnt_role="a")


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(make_df(spark, schema, rows))


def make_conversation(conv_id: int, *texts: str) -> list[tuple]:
    return [(conv_id, turn, "ua"[turn % 2], text) for turn, text in enumerate(texts)]


def formatted(
    spark, chosen, rejected, template=SHORT_TEMPLATE, **options
) -> list[tuple]:
    """Return the prompt, both completions and the text each mask selects, sorted by id and part."""
    result_df = format_preferences(
        make_turns_df(spark, chosen),
        make_turns_df(spark, rejected),
        template,
        **options,
    )
    return [
        (
            row.prompt,
            row.chosen,
            row.rejected,
            [row.chosen[start:end] for start, end in row.chosen_mask],
            [row.rejected[start:end] for start, end in row.rejected_mask],
        )
        for row in sorted(result_df.collect())
    ]


def test_prompt_ends_at_first_differing_turn_even_if_later_turns_match(spark):
    chosen = make_conversation(1, "q", "r", "s", "🙂", "t", "v")
    rejected = make_conversation(1, "q", "r", "s", "no", "t")
    assert formatted(spark, chosen[::-1], rejected) == [
        ("<u>q;<a>r;<u>s;", "<a>🙂;<u>t;<a>v;", "<a>no;<u>t;", ["🙂;", "v;"], ["no;"])
    ]


def test_default_template_is_chatml(spark):
    ((prompt, chosen, _, mask, _),) = formatted(
        spark, make_conversation(1, "q", "r"), make_conversation(1, "q"), ChatTemplate()
    )
    assert (prompt, chosen) == (
        "<|im_start|>u\nq<|im_end|>\n",
        "<|im_start|>a\nr<|im_end|>\n",
    )
    assert mask == []


def test_handles_identical_unrelated_and_unpaired_conversations(spark):
    chosen = (
        make_conversation(1, "q", "r")
        + make_conversation(2, "q")
        + make_conversation(3, "q", "r")
    )
    rejected = (
        make_conversation(1, "q", "r") + [(2, 0, "a", "q")] + make_conversation(4, "q")
    )
    assert formatted(spark, chosen, rejected) == [
        ("<u>q;<a>r;", "", "", [], []),
        ("", "<u>q;", "<a>q;", [], ["q;"]),
        ("", "<u>q;<a>r;", "", ["r;"], []),
        ("", "", "<u>q;", [], []),
    ]


def test_handles_nulls_tied_turns_and_duplicate_rows(spark):
    shared_turns = [
        (1, None, None, "s"),
        (1, 0, "u", "y"),
        (1, 0, "u", "x"),
        (None, 0, "u", "lost"),
    ]
    assert formatted(
        spark,
        [*shared_turns, *shared_turns, (1, 1, "a", None)],
        [*shared_turns, (1, 1, "a", "r")],
    ) == [("<unknown>s;<u>x;<u>y;", "<a>;", "<a>r;", [";"], ["r;"])]


def test_long_texts_are_compared_without_truncation(spark):
    long_text = "w" * 2_000_000
    chosen = make_conversation(1, long_text, f"{long_text}a")
    rejected = make_conversation(1, long_text, f"{long_text}b")
    ((prompt, _, _, *masks),) = formatted(spark, chosen, rejected)
    assert prompt == f"<u>{long_text};" and masks == [
        [f"{long_text}a;"],
        [f"{long_text}b;"],
    ]


def test_concatenated_conversation_parts_match_unsplit_output(spark):
    texts = [str(turn) for turn in range(23)]
    chosen = make_conversation(1, *texts)
    rejected = make_conversation(1, *texts[:9], "other", *texts[10:])
    parts = formatted(spark, chosen, rejected, turns_per_part=4)
    *rendered, chosen_masks, rejected_masks = zip(*parts)
    concatenated = (
        *map("".join, rendered),
        sum(chosen_masks, []),
        sum(rejected_masks, []),
    )
    assert len(parts) == 6 and [concatenated] == formatted(spark, chosen, rejected)


def test_empty_input(spark):
    assert formatted(spark, [], []) == []


def test_physical_plan_has_no_python_udfs(spark):
    plan = get_physical_plan(
        format_preferences(
            make_turns_df(spark, make_conversation(1, "q")),
            make_turns_df(spark, make_conversation(1, "r")),
        )
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
