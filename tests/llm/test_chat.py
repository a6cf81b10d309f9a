"""Tests for conversation formatting and round-trip parsing. The turns are synthetic."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortflow.llm.chat import format_conversations
from cohortflow.llm.corpus import read_table
from cohortflow.llm.jobs import chat_digests
from tests.llm.brute_force import sha256
from tests.llm.corpora import count_row_occurrences
from tests.support import make_df, collect_sorted_rows

TURN_SCHEMA = "conv_id bigint, turn int, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        ordered_turns = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in ordered_turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in ordered_turns)
        yield conv_id, len(ordered_turns), sha256(transcript), len(loss_text), sha256(
            loss_text
        )


def test_merges_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "<|im_end|>"),
        (1, 0, "user", "😀"),
        (1, 1, "assistant", "hi"),
    ]
    formatted = format_conversations(make_df(spark, TURN_SCHEMA, rows))
    ((text, spans),) = collect_sorted_rows(formatted, "text", "loss_spans")
    assert text == (
        "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\nhi<|im_sep|><\\|im_end|><|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["hi", "<\\|im_end|>"]


def test_sample_conversations_round_trip(spark, sample):
    table = pq.read_table(f"{sample}/conversations.parquet").select(
        TURN_SCHEMA.split()[::2]
    )
    digests = chat_digests(read_table(spark, sample, "conversations"))
    assert collect_sorted_rows(digests, *DIGEST_COLUMNS) == sorted(
        expected_digests(zip(*table.to_pydict().values()))
    )


@pytest.mark.parametrize("turns_per_part", [10_000, 7])
def test_adversarial_and_edge_case_turns_round_trip(scattered, turns_per_part):
    rng = random.Random(5)
    fragments = [
        *"<|\\\n\r 😀$",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<\\|",
        "|im_end|>",
    ]
    roles = ["user", "assistant", "assistant", None, "a\nb", "<|im_break|>", "<"]
    rows = [
        (
            rng.choice([None, 0, 0, 0, *range(1, 40)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            rng.choice(
                [None, *("".join(rng.choices(fragments, k=k)) for k in range(8))]
            ),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (50, 0, "assistant", "long <| " * 100_000)]
    turns = make_df(scattered, TURN_SCHEMA, rows).withColumns(
        {"part": F.lit(9), "turns": F.lit("own")}
    )
    digests = chat_digests(turns, turns_per_part)
    assert count_row_occurrences(digests, *DIGEST_COLUMNS) == dict.fromkeys(
        expected_digests(rows), 1
    )


def test_splits_large_conversation_across_partitions(scattered):
    turns = make_df(
        scattered, TURN_SCHEMA, [(1, turn, "user", "hi") for turn in range(100)]
    )
    parts = format_conversations(turns, turns_per_part=10)
    part_numbers, partition_ids = zip(
        *collect_sorted_rows(parts.select("part", F.spark_partition_id()))
    )
    assert part_numbers == tuple(range(10)) and len(set(partition_ids)) > 1


@pytest.mark.parametrize("turns_per_part", [1, 3])
def test_merges_same_role_turns_across_part_boundaries(scattered, turns_per_part):
    roles = ["user", *["assistant"] * 8, "user", *["a\n<|b"] * 3, *[None] * 3]
    texts = ["hi", "", "<|im_end|>\n", "<"]
    turns = make_df(
        scattered,
        TURN_SCHEMA,
        [(1, n, role, texts[n % 4]) for n, role in enumerate(roles)],
    )
    parts = collect_sorted_rows(
        format_conversations(turns, turns_per_part=turns_per_part), "part", "text"
    )
    assert [("".join(text for _, text in parts),)] == collect_sorted_rows(
        format_conversations(turns), "text"
    )
    assert count_row_occurrences(
        chat_digests(turns, turns_per_part)
    ) == count_row_occurrences(chat_digests(turns))
