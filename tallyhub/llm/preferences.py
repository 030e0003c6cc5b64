"""Format preference pairs as a prompt and two masked completions, using only DataFrame functions.

A typical pair is aggregated in one shuffle and compared within a single row. A very long pair has
its turns numbered by a range sort and split into chunks, each of which is processed the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.frames import AliasedFrame, materialize_lookup_table, text_or_empty
from tallyhub.operators.grouping import assign_row_numbers, skew_join, sort_into_runs
from tallyhub.session import materialize

SIDES = ("chosen", "rejected")

_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "digest"]


class ChatTemplate(NamedTuple):
    """A turn is rendered as ``before_role``, its role, ``after_role``, its text, ``after_text``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: Sequence[str] = ("assistant",)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_piece: int = 512,
    id_col: str = "conv_id",
) -> DataFrame:
    """Render two tables of turns (id, turn, role, text) as one row per preference pair.

    ``prompt`` is the longest common prefix of turns, compared by role and text. The remaining turns
    on each side are rendered as ``chosen`` and ``rejected``. ``chosen_mask`` and ``rejected_mask``
    list the end-exclusive character spans of each completion that count towards the loss: the text
    and closing marker of each turn in a trained role. ``n_prompt_turns``, ``n_chosen_turns`` and
    ``n_rejected_turns`` are the turn counts of the three parts. ``status`` is "ok", "identical", or
    "one_sided" if one side is missing or is a strict prefix of the other.

    A pair longer than ``turns_per_piece`` turns is split across rows, so no task has to collect all
    of it. Concatenate the strings in ``piece`` order; mask offsets are relative to each row.

    Turn numbers are used only for ordering: nulls sort last, and a hash of role and text breaks ties.
    Duplicate rows are dropped. A null role becomes "unknown", a null text becomes empty, and null is
    a valid id. Texts are never modified, even if they contain markers. Other columns are ignored.
    """
    turns = _turns(chosen, "chosen", id_col).union(_turns(rejected, "rejected", id_col))
    turn_counts = turns.groupBy(F.xxhash64("pair").alias("long_pair"), "side").count()
    long_pairs, n_long = materialize_lookup_table(
        turn_counts.filter(F.col("count") > turns_per_piece).select("long_pair")
    )
    is_long = F.xxhash64("pair") == F.col("long_pair")

    chunks = _collect_turns(
        turns.join(long_pairs, is_long, "anti").withColumn(
            "piece", F.lit(0).cast("long")
        )
    )
    chunks = chunks.select(
        "*", F.col("n_alike").alias("n_prompt_turns"), *map(_length, SIDES)
    )
    if n_long:
        chunks = chunks.unionByName(
            _chunk_long_pairs(turns.join(long_pairs, is_long, "semi"), turns_per_piece)
        )

    n_prompt = F.col("n_prompt_turns")
    chunk_prompt_len = F.when(
        n_prompt >= F.col("piece") * turns_per_piece, F.col("n_alike")
    ).otherwise(0)
    completions = {
        side: F.slice(side, chunk_prompt_len + 1, F.size(side)) for side in SIDES
    }
    n_turns = {side: F.col(f"{side}_length") - n_prompt for side in SIDES}
    n_completions = F.sign(n_turns["chosen"]) + F.sign(n_turns["rejected"])
    status = F.when(n_completions == 2, "ok").when(n_completions == 1, "one_sided")
    return chunks.select(
        F.col("pair").alias(id_col),
        "piece",
        status.otherwise("identical").alias("status"),
        _render_turns(F.slice("chosen", 1, chunk_prompt_len), template).alias("prompt"),
        *[_render_turns(completions[side], template).alias(side) for side in SIDES],
        *[_mask(completions[side], template).alias(f"{side}_mask") for side in SIDES],
        n_prompt,
        *[n_turns[side].alias(f"n_{side}_turns") for side in SIDES],
    )


def _turns(conversations: DataFrame, side: str, id_col: str) -> DataFrame:
    aliased = AliasedFrame(conversations)
    role = F.coalesce(aliased["role"], F.lit("unknown"))
    text = text_or_empty(aliased["text"])
    return aliased.rows.select(
        aliased[id_col].alias("pair"),
        F.lit(side).alias("side"),
        aliased["turn"].isNull().alias("is_unnumbered"),
        aliased["turn"].alias("turn"),
        F.xxhash64(role, text).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    )


def _length(side: str) -> Column:
    return F.size(side).cast("long").alias(f"{side}_length")


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns per chunk, with their common prefix length as ``n_alike``."""
    turn = F.struct(*_TURN_SORT_COLUMNS, "role", "text")
    side_aggs = [
        F.sort_array(F.collect_set(F.when(F.col("side") == side, turn))).alias(side)
        for side in SIDES
    ]
    matches = F.zip_with(
        *SIDES,
        lambda left, right: left.role.eqNullSafe(right.role)
        & (left.text == right.text),
    )
    prefix_len = F.array_position(F.array_append(matches, False), False) - 1
    return (
        turns.groupBy("pair", "piece").agg(*side_aggs).withColumn("n_alike", prefix_len)
    )


def _chunk_long_pairs(turns: DataFrame, turns_per_piece: int) -> DataFrame:
    """Split long pairs into chunks, each annotated with its pair's prompt and side lengths."""
    sorted_runs = materialize(
        sort_into_runs(turns.distinct(), ["pair", "side"], _TURN_SORT_COLUMNS)
    )
    numbered = assign_row_numbers(sorted_runs, ["pair", "side"], "position")
    chunk_idx = F.floor((F.col("position") - 1) / turns_per_piece)
    chunks = materialize(_collect_turns(numbered.withColumn("piece", chunk_idx)))

    prefix_end = F.col("piece") * turns_per_piece + F.col("n_alike")
    first_mismatch = F.min(F.when(F.col("n_alike") < turns_per_piece, prefix_end))
    lengths = chunks.groupBy("pair").agg(
        F.coalesce(first_mismatch, F.max(prefix_end)).alias("n_prompt_turns"),
        *[F.sum(_length(side)).alias(f"{side}_length") for side in SIDES],
    )
    return skew_join(chunks, materialize(lengths), ["pair"], "left")


def _render_turn_parts(turn: Column, template: ChatTemplate) -> tuple[Column, Column]:
    header = F.concat(
        F.lit(template.before_role), turn.role, F.lit(template.after_role)
    )
    return header, F.concat(turn.text, F.lit(template.after_text))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return F.array_join(
        F.transform(turns, lambda turn: F.concat(*_render_turn_parts(turn, template))),
        "",
    )


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header, body = _render_turn_parts(turn, template)
        start = acc.length + F.length(header)
        end = start + F.length(body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(
            turn.role.isin(*template.trained_roles), extended_spans
        ).otherwise(acc.spans)
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial = F.struct(F.lit(0), F.array())
    initial = initial.cast(
        "struct<length long, spans array<struct<start long, end long>>>"
    )
    return F.aggregate(turns, initial, accumulate_spans).spans
