"""All chat turns in this module are synthetic test data."""

import random
import re
from collections import defaultdict

from stintwise.llm.chat import ChatTemplate, format_chats
from stintwise.llm.queries import chat_transcripts
from tests.llm.corpora import (
    get_physical_plan,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_conversations(turns: list[tuple]) -> dict:
    """Return each conversation's rendered text and copy count, after removing duplicates and prefixes of others."""
    chats = defaultdict(tuple)
    ids_by_chat = defaultdict(list)
    for conv_id, _, role, text in sorted(turns):
        chats[conv_id] += (f"<|im_start|>{role}\n{text}<|im_end|>\n",)
    for conv_id, chat in chats.items():
        ids_by_chat[chat].append(conv_id)
    prefixes = {chat[:length] for chat in ids_by_chat for length in range(len(chat))}
    return {
        min(ids): ("".join(chat), len(ids))
        for chat, ids in ids_by_chat.items()
        if chat not in prefixes
    }


def reassemble_conversations(rows: list) -> dict:
    chats = {}
    for row in sorted(rows):
        chats[row.conv_id] = (chats.get(row.conv_id, [""])[0] + row.text, row.n_copies)
    return chats


def test_prefix_deduplication_matches_brute_force_across_parts(spark):
    rng = random.Random(10)
    turns = [
        (
            conv_id,
            turn,
            *rng.choice(
                [("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "a")]
            ),
        )
        for conv_id in range(300)
        for turn in range(rng.randrange(1, 7))
    ]
    rows = format_chats(
        table(spark, rng.sample(turns, len(turns)), TURNS_SCHEMA), turns_per_part=2
    ).collect()
    assert reassemble_conversations(rows) == brute_force_conversations(turns)
    assert (
        max(row.n_turns for row in rows) == 2 and max(row.n_copies for row in rows) > 1
    )


def test_turn_numbers_only_affect_ordering(spark):
    rng = random.Random(3)
    turns = [
        (conv_id, turn, "user", rng.choice("ab"))
        for conv_id in range(99)
        for turn in range(conv_id % 5 + 1)
    ]
    renumbered = [
        (conv_id, (turn - 1) * 5000 * conv_id + turn, *message)
        for conv_id, turn, *message in turns
    ]
    rows = sorted(format_chats(table(spark, renumbered, TURNS_SCHEMA)).collect())
    assert rows == sorted(format_chats(table(spark, turns, TURNS_SCHEMA)).collect())
    assert len(rows) == len(
        brute_force_conversations(turns)
    ) and reassemble_conversations(rows) == brute_force_conversations(turns)


def test_long_chat_and_its_prefixes_deduplicate_to_one_row(spark, group_limit):
    lengths = {1: 2, 2: 4097, 3: 10_000}
    roles = ("user", "assistant")
    turns = [
        (conv_id, turn, roles[turn % 2], str(turn))
        for conv_id in lengths
        for turn in range(lengths[conv_id])
    ]
    responses = [f"{turn}<|im_end|>\n" for turn in range(1, 10_000, 2)]
    with group_limit(3000):
        (row,) = format_chats(table(spark, turns, TURNS_SCHEMA)).collect()
    assert (
        row[:4] == (3, 0, 10_000, 1)
        and [row.text[slice(*span)] for span in row.trained_spans] == responses
    )

    parts = sorted(
        format_chats(table(spark, turns, TURNS_SCHEMA), turns_per_part=4001).collect()
    )
    assert [part.n_turns for part in parts] == [4001, 4001, 1998]
    assert [
        part.text[slice(*span)] for part in parts for span in part.trained_spans
    ] == responses


def test_edge_case_turns_and_trained_spans(spark):
    long_text = "é" * 1_000_000
    turns = [
        (1, None, "system", "🏁"),
        (1, 5, None, None),
        (1, 9, "assistant", "hi"),
        (1, 9, "assistant", "hi"),
        (2, 1, "system", "🏁"),
        (3, 0, "user", "one"),
        (3, 0, "user", "two"),
        (4, 0, "assistant", long_text),
        (None, 0, "user", "lost"),
    ]
    chats = format_chats(
        add_conflicting_columns(table(spark, turns, TURNS_SCHEMA), "part", "digest"),
        ChatTemplate("[", "]", ";"),
    )
    first_chat, tied_chat, long_chat = sorted(chats.collect())
    assert first_chat == (1, 0, 3, 1, "[system]🏁;[unknown];[assistant]hi;", [(31, 34)])
    assert (
        sorted(tied_chat.text.split(";")) == ["", "[user]one", "[user]two"]
        and tied_chat.trained_spans == []
    )
    assert long_chat.text[slice(*long_chat.trained_spans[0])] == long_text + ";"
    assert not re.search("Python|Arrow", get_physical_plan(chats))


def test_empty_input(spark):
    assert format_chats(table(spark, [], TURNS_SCHEMA)).collect() == []


def test_job_matches_reference_on_sample_data(spark, small_dir):
    turns = [
        tuple(row.values()) for row in read_sample_rows(small_dir, "conversations")
    ]
    assert reassemble_conversations(
        chat_transcripts(spark, small_dir).collect()
    ) == brute_force_conversations(turns)
