"""Chat formatting for logs that hold a conversation again each time it has grown, in built-in functions only.

Each turn gets the rolling hash of the turns before it. A conversation whose own hash is among those is a snapshot of
a longer one, and an anti-join removes it. Only hashes take part in that; texts are shuffled once, to be rendered.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.scratch import save_durable, scratch_tables
from stintwise.operators.groups import GroupOps, apply_by_group_size
from stintwise.operators.joins import join_null_safe

_TURN_KEY = ["conv_id", "turn", "digest"]
_PART_KEY = ["conv_id", "part"]
_HASH_LANES = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as `before_role`, role, `after_role`, text, `after_text`. The defaults are ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render the conversations of (conv_id, turn, role, text) rows that no other conversation continues.

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `trained_spans`: the code points, from `start` up to
    `end`, of what the trained role said, end marks included. Conversations are compared by their roles and texts in
    turn order; the turn numbers themselves play no part. Of equal ones the smallest id stays, and `n_copies` counts
    them. A conversation is one row, part 0. For logs with conversations too long for a row, `turns_per_part` cuts
    those that stay into rows of so many turns.

    A null text is empty, and a null role is the template's `missing_role`. Turns without a number come first. Turns
    that share a number all stay, in an order fixed by their content, but a repeated row counts once. Rows without a
    `conv_id` belong to no conversation and are left out. Texts are never cut, other columns are ignored, and no rows
    give no rows.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(template.missing_role))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    body = F.concat(text, F.lit(template.after_text))
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.unhex(F.md5(F.concat(F.md5(role), text))).alias("digest"),
        F.concat(
            F.lit(template.before_role), role, F.lit(template.after_role), body
        ).alias("rendered"),
        F.when(role == template.trained_role, F.length(body)).alias("trained_chars"),
    )
    with scratch_tables(turns.sparkSession) as scratch:
        sizes = scratch.save(
            turns.select(
                *_TURN_KEY, F.length("rendered").alias("chars"), "trained_chars"
            ).distinct()
        )
        rolled = scratch.save(
            apply_by_group_size(sizes, ["conv_id"], _with_prefix_hashes)
        )
        if turns_per_part:
            rolled = rolled.withColumn(
                "part", F.floor((F.col("place") - 1) / turns_per_part)
            )
            turns = join_null_safe(
                turns,
                save_durable(rolled.select(*_TURN_KEY, "part")),
                _TURN_KEY,
                "inner",
            )
        else:
            rolled, turns = (
                rows.withColumn("part", F.lit(0).cast("long"))
                for rows in (rolled, turns)
            )
        outlines = save_durable(
            _summarise_parts(rolled).join(
                _find_maximal_conversations(rolled), "conv_id"
            )
        )
    in_order = F.sort_array(F.collect_set(F.struct("turn", "digest", "rendered")))
    texts = turns.groupBy(*_PART_KEY).agg(
        F.array_join(in_order["rendered"], "").alias("text")
    )
    return texts.join(outlines, _PART_KEY).select(
        *_PART_KEY, "n_turns", "n_copies", "text", "trained_spans"
    )


def _with_prefix_hashes(turns: DataFrame, groups: GroupOps) -> DataFrame:
    """Add each turn's `place`, where its text comes to an `end`, and the hashes of the turn and of the run up to it.

    The hash of a run of turns is the sum of 128-bit hashes of each turn's place and content.
    """
    placed = groups.numbered(turns, ["conv_id"], ["turn", "digest"], "place")
    terms = {
        lane: F.xxhash64(F.lit(lane), "place", "digest").cast("decimal(20,0)")
        for lane in _HASH_LANES
    }
    runs = {f"{lane}_so_far": F.col(lane) for lane in _HASH_LANES}
    return groups.running_sum(
        placed.withColumns(terms), ["conv_id"], ["place"], end=F.col("chars"), **runs
    )


def _find_maximal_conversations(rolled: DataFrame) -> DataFrame:
    """The conversations to keep, with `n_copies`."""
    prefixes = rolled.select(
        *((F.col(f"{lane}_so_far") - F.col(lane)).alias(lane) for lane in _HASH_LANES)
    )
    wholes = rolled.groupBy("conv_id").agg(
        *(F.sum(lane).alias(lane) for lane in _HASH_LANES)
    )
    distinct = wholes.groupBy(*_HASH_LANES).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    return distinct.join(prefixes.distinct(), _HASH_LANES, "left_anti").select(
        "conv_id", "n_copies"
    )


def _summarise_parts(rolled: DataFrame) -> DataFrame:
    """Each part's `n_turns` and `trained_spans`."""
    end, origin = F.col("end"), F.col("origin")
    span = F.when(
        F.col("trained_chars").isNotNull(),
        F.struct((end - F.col("trained_chars")).alias("start"), end),
    )
    parts = rolled.groupBy(*_PART_KEY).agg(
        F.count("*").alias("n_turns"),
        F.min(end - F.col("chars")).alias("origin"),
        F.sort_array(F.collect_list(span)).alias("spans"),
    )
    shifted = F.transform(
        "spans",
        lambda at: F.struct(
            *((at[name] - origin).alias(name) for name in ("start", "end"))
        ),
    )
    return parts.select(*_PART_KEY, "n_turns", shifted.alias("trained_spans"))
