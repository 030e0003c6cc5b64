"""Tests for preference pair prompts, completions and masks. All conversations are synthetic."""

import pytest

from tallyhub.llm.preferences import ChatTemplate, format_preferences
from tests.llm.samples import get_executed_plan, add_conflicting_columns
from tests.support import collect_sorted_tuples

SIMPLE_TEMPLATE = ChatTemplate("<", ">", ";", ["a"])


def make_turns_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def parse_conversation(conv_id, transcript, step=1):
    """Parse a transcript such as "u:hi a:yes" into one row per turn."""
    return [
        (conv_id, n * step, *turn.split(":"))
        for n, turn in enumerate(transcript.split())
    ]


def test_prompt_is_longest_common_prefix_of_turns(spark):
    chosen = (
        parse_conversation(1, "u:q a:x u:r a:é u:s a:z")
        + parse_conversation(2, "u:q a:x")
        + parse_conversation(3, "u:q")
        + parse_conversation(4, "u:q")
    )
    rejected = (
        parse_conversation(1, "u:q a:x u:r a:n u:s", step=10)
        + parse_conversation(2, "s:q a:x")
        + parse_conversation(3, "u:q")
    )
    rejected += parse_conversation(4, "u:q a:x") + parse_conversation(5, "a:x")
    pairs = format_preferences(
        make_turns_df(spark, chosen), make_turns_df(spark, rejected), SIMPLE_TEMPLATE
    )
    assert collect_sorted_tuples(
        pairs, "conv_id", "status", "n_prompt_turns", "prompt", "chosen", "rejected"
    ) == [
        (1, "ok", 3, "<u>q;<a>x;<u>r;", "<a>é;<u>s;<a>z;", "<a>n;<u>s;"),
        (2, "ok", 0, "", "<u>q;<a>x;", "<s>q;<a>x;"),
        (3, "identical", 1, "<u>q;", "", ""),
        (4, "one_sided", 1, "<u>q;", "", "<a>x;"),
        (5, "one_sided", 0, "", "", "<a>x;"),
    ]
    first_pair = pairs.where("conv_id = 1").first()
    assert [first_pair.chosen[start:end] for start, end in first_pair.chosen_mask] == [
        "é;",
        "z;",
    ]
    assert [
        first_pair.rejected[start:end] for start, end in first_pair.rejected_mask
    ] == ["n;"]
    assert not any(
        keyword in get_executed_plan(pairs) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_orders_nulls_ties_and_duplicate_rows_consistently(spark):
    shared_turns = [(None, 0, None, None), (None, 1, "u", "p"), (None, 1, "u", "q")]
    long_text = "long " * 200_000
    chosen = make_turns_df(
        spark, [*shared_turns, *shared_turns, (None, None, "a", long_text)]
    )
    (pair,) = format_preferences(
        chosen,
        make_turns_df(spark, [(None, 2, "a", ""), *shared_turns[::-1]]),
        SIMPLE_TEMPLATE,
    ).collect()
    assert pair.prompt in ("<unknown>;<u>p;<u>q;", "<unknown>;<u>q;<u>p;")
    assert (pair.conv_id, pair.chosen, pair.rejected) == (
        None,
        f"<a>{long_text};",
        "<a>;",
    )


@pytest.mark.parametrize("turns_per_piece", [1, 7, 5000])
def test_chunks_concatenate_to_full_pair(spark, turns_per_piece):
    chosen = [(1, n, "ua"[n % 2], f"t{n}") for n in range(1000)]
    rejected = chosen[:401] + [(1, n, "a", "no") for n in range(401, 600)]
    pairs = format_preferences(
        make_turns_df(spark, chosen),
        make_turns_df(spark, rejected),
        SIMPLE_TEMPLATE,
        turns_per_piece,
    )
    chunks = pairs.orderBy("piece").collect()
    expected_turns = {
        "prompt": chosen[:401],
        "chosen": chosen[401:],
        "rejected": rejected[401:],
    }
    for column, turns in expected_turns.items():
        assert "".join(row[column] for row in chunks) == "".join(
            f"<{role}>{text};" for *_, role, text in turns
        )
    loss_spans = [
        row.chosen[start:end] for row in chunks for start, end in row.chosen_mask
    ]
    assert loss_spans == [f"t{n};" for n in range(401, 1000, 2)]


def test_empty_input_returns_no_pairs(spark):
    assert (
        format_preferences(make_turns_df(spark, []), make_turns_df(spark, [])).count()
        == 0
    )
