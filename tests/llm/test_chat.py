"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from closemark.llm import chat, queries
from tests.helpers import assert_same_rows, get_executed_plan, collect_records
from tests.llm.corpora import frame, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_conversations(formatted_df):
    """Return the turns and loss texts of each conversation, combined across all its parts."""
    turns, loss_texts = {}, {}
    text = F.col("formatted")
    columns = {
        "turns": chat.parse_turns(text),
        "losses": chat.extract_loss_texts(text, F.col("loss_spans")),
    }
    for row in collect_records(formatted_df.withColumns(columns).orderBy("part")):
        turns.setdefault(row["conv_id"], []).extend(
            (turn["role"], turn["text"]) for turn in row["turns"]
        )
        loss_texts.setdefault(row["conv_id"], []).extend(row["losses"])
    return turns, loss_texts


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "b<|"),
        (1, 0, "user", "é"),
        (1, 2, "assistant", "a"),
        (1, 7, "user", ""),
    ]
    (result,) = collect_records(
        chat.format_conversations(frame(spark, rows, TURNS_SCHEMA))
    )
    assert result["formatted"] == (
        "<|im_start|>user\né<|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b<\\|<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert result["loss_spans"] == [
        {"start": 52, "length": 1},
        {"start": 63, "length": 4},
    ]


@pytest.mark.parametrize("turns_per_part", [chat.TURNS_PER_PART, 4])
def test_adversarial_texts_and_roles_round_trip(spark, turns_per_part):
    rng = random.Random(0)
    fragments = [
        chat.START,
        chat.SEPARATOR,
        chat.END,
        "assistant\n",
        *"<<\\\\||>\n 東🙂$1%+",
    ]
    roles = ["user", "assistant", "assistant", "", "tool\ncall <|im_end|>\n"]

    def generate_turn():
        return rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [generate_turn() for _ in range(rng.randint(1, 12))]
        for conv_id in range(150)
    }
    conversations[150] = [generate_turn() for _ in range(3_000)] + [
        ("assistant", "<|" * 300_000)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns, loss_texts = parse_conversations(
        chat.format_conversations(
            frame(spark, rows, TURNS_SCHEMA), turns_per_part=turns_per_part
        )
    )
    assert turns == conversations
    assert loss_texts == {
        conv_id: [text for role, text in conv_turns if role == "assistant"]
        for conv_id, conv_turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_and_clashing_columns(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 0, "user", "z"),
        (1, 0, None, None),
        (1, 0, "user", "z"),
        (None, 0, "b", "c"),
    ]
    turns, _ = parse_conversations(
        chat.format_conversations(
            with_clashing_columns(frame(spark, rows, TURNS_SCHEMA))
        )
    )
    assert turns == {
        1: [("", ""), ("user", "z"), ("user", "z"), ("a", "last")],
        None: [("b", "c")],
    }


def test_short_conversation_is_one_row_regardless_of_turn_numbers(spark):
    rows = [(1, -5_000, "user", "a"), (1, 10**12, "user", "b"), (1, None, "user", "c")]
    formatted_df = chat.format_conversations(frame(spark, rows, TURNS_SCHEMA)).drop(
        "loss_spans"
    )
    assert_same_rows(
        formatted_df,
        [(1, 0, True, "<|im_start|>user\na<|im_sep|>b<|im_sep|>c<|im_end|>\n")],
    )


def test_splits_conversation_with_many_duplicate_turn_numbers(spark, either_scale):
    rows = [(None, 0, "user", "same")] * 95 + [
        (None, None, "assistant", f"{i:02d}") for i in range(30)
    ]
    turns_df = frame(spark, [*rows, (1, 0, "user", "alone")], TURNS_SCHEMA).repartition(
        3
    )
    formatted_df = chat.format_conversations(turns_df, turns_per_part=10)
    sizes_df = formatted_df.select(
        "conv_id", "part", "is_whole", F.size(chat.parse_turns(F.col("formatted")))
    )
    assert_same_rows(
        sizes_df,
        [
            *((None, part, False, 10) for part in range(12)),
            (None, 12, False, 5),
            (1, 0, True, 1),
        ],
    )
    assert parse_conversations(formatted_df)[0] == {
        None: [row[2:] for row in rows],
        1: [("user", "alone")],
    }


def test_splits_conversation_with_long_turns_by_byte_size(spark):
    rows = [(1, i, "assistant", str(i) * 600) for i in range(6)]
    formatted_df = chat.format_conversations(
        frame(spark, rows, TURNS_SCHEMA), turns_per_part=100, part_bytes=1_200
    )
    assert_same_rows(
        formatted_df.select("part", F.size("loss_spans")), [(0, 2), (1, 2), (2, 2)]
    )
    assert parse_conversations(formatted_df)[1] == {1: [row[3] for row in rows]}


def test_digests_cover_all_conversation_parts_in_order(spark):
    def sha256_hex(texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    conversations = {
        conv_id: [(("user", "assistant")[i % 2], f"é{i}") for i in range(n)]
        for conv_id, n in ((1, 3), (2, 2_500))
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        formatted_length = sum(
            len(f"{chat.START}{role}\n{text}{chat.END}") for role, text in turns
        )
        turns_digest = sha256_hex(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                turns_digest,
                len(loss_text),
                sha256_hex(loss_text),
                formatted_length,
            )
        )
    assert_same_rows(
        queries.chat_digests(frame(spark, rows[::-1], TURNS_SCHEMA)), expected
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, data_dir):
    plan = get_executed_plan(
        chat.format_conversations(
            spark.read.parquet(f"{data_dir}/conversations.parquet")
        )
    )
    assert plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(frame(spark, [], TURNS_SCHEMA)).collect() == []
