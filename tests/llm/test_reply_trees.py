"""Test reply trees and the chat template. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, inline

from tallybank.llm import chat_template, jobs
from tallybank.llm.reply_trees import format_reply_trees, thread_turns
from tests.llm.support import (
    collect_row_counts,
    read_sample_rows,
    add_conflicting_columns,
)

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def _create_df(spark, rows, schema):
    return add_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))


def _parse_chats(chats_df):
    parsed = chats_df.select(
        "conv_id", chat_template.parse_chat(col("formatted"))
    ).collect()
    return Counter((conv_id, tuple(map(tuple, turns))) for conv_id, turns in parsed)


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_brute_force_root_to_leaf_ranking(spark, branches):
    rng = random.Random(4)
    rows = []
    expected = Counter()
    for conv_id, size in enumerate([1, 2, 7, 30, 90]):
        paths = {}
        for n in range(size):
            parent = rng.randrange(max(n - 3, 0), n) if n else None
            rows.append(
                (conv_id, n, parent, "user", f"text {n}", float(rng.randrange(3)))
            )
            paths[n] = [*paths.get(parent, []), rows[-1]]
        leaves = set(paths) - {path[-1][2] for path in paths.values()}
        ranked = sorted(
            (-sum(m[5] for m in paths[n]) / len(paths[n]), -len(paths[n]), n)
            for n in leaves
        )
        expected.update(
            (conv_id, tuple(m[3:5] for m in paths[n])) for *_, n in ranked[:branches]
        )
    assert (
        _parse_chats(
            format_reply_trees(_create_df(spark, rows, MESSAGES_SCHEMA), branches)
        )
        == expected
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 0.0),
        *[(1, 2, 1, "assistant", "better", 1.0)] * 2,
        *[(2, n, (n + 1) % 3, "user", "on a cycle", 9.0) for n in range(3)],
        (2, 5, 0, "user", "below a cycle", 9.0),
        (2, 6, None, "user", "rooted", 0.0),
        (None, None, None, None, None, None),
    ]
    assert _parse_chats(
        format_reply_trees(_create_df(spark, rows, MESSAGES_SCHEMA))
    ) == {
        (1, (("user", "orphan"), ("assistant", "better"))): 1,
        (2, (("user", "rooted"),)): 1,
        (None, (("", ""),)): 1,
    }


def test_threading_flat_log_preserves_all_rows(spark):
    rows = [(1, None, "user", "last"), (1, 4, "user", "b"), *[(1, 4, "user", "a")] * 2]
    chats_df = format_reply_trees(thread_turns(_create_df(spark, rows, TURNS_SCHEMA)))
    assert _parse_chats(chats_df) == {
        (1, tuple(("user", text) for text in ["a", "a", "b", "last"])): 1
    }


def test_message_ids_are_sequential_across_turn_blocks(spark):
    turns = [
        -(2**63),
        -5000,
        -1024,
        -1,
        0,
        1023,
        1024,
        1024,
        7000,
        2**63 - 1,
        None,
        None,
    ]
    log = [(turn, "user", f"{n:02}") for n, turn in enumerate(turns, 1)]
    rows = [(conv_id, *row) for row in reversed(log) for conv_id in (1, None)]
    actual = collect_row_counts(
        thread_turns(_create_df(spark, rows, TURNS_SCHEMA)),
        "conv_id",
        "message_id",
        "text",
    )
    assert actual == Counter((conv_id, int(text), text) for conv_id, _, _, text in rows)


def test_concatenated_parts_match_unsplit_conversation(spark):
    rows = [(n // 10, n, ["user", "assistant"][n % 2], f"<|{n}") for n in range(14)]
    messages_df = thread_turns(_create_df(spark, rows, TURNS_SCHEMA))
    unsplit_df = format_reply_trees(messages_df)
    parts_df = format_reply_trees(messages_df, turns_per_part=4)
    part_rows = parts_df.orderBy("conv_id", "part").collect()
    assert [(row.part, row.n_parts) for row in part_rows] == [
        (0, 3),
        (1, 3),
        (2, 3),
        (0, 1),
    ]
    assert (
        "".join(r.formatted for r in part_rows[:3])
        == unsplit_df.where("conv_id = 0").first().formatted
    )
    assert collect_row_counts(
        chat_template.compute_checksums(parts_df)
    ) == collect_row_counts(chat_template.compute_checksums(unsplit_df))


def test_escaping_prevents_delimiter_injection_in_text_and_role(spark):
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "😀",
        "%",
        "+",
        " ",
    ]
    rng = random.Random(5)

    def generate_payload():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["assistant", generate_payload()]), generate_payload())
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    chats.append([("user", "<\\" * 200_000), ("assistant", "é<|" * 200_000)])
    chats_df = spark.createDataFrame(
        [(c,) for c in chats], "turns array<struct<role:string,text:string>>"
    )
    rendered_df = chats_df.select(
        "turns", inline(array(chat_template.render_chat(col("turns"))))
    )
    for turns, formatted, parsed, loss_text in rendered_df.select(
        "turns",
        "formatted",
        chat_template.parse_chat(col("formatted")),
        chat_template.extract_loss_text(col("formatted"), col("loss_spans")),
    ).collect():
        assert parsed == turns and formatted.count("<|") == 2 * len(turns)
        assert loss_text == "".join(text for role, text in turns if role == "assistant")


def test_empty_input_yields_no_chats(spark):
    assert format_reply_trees(
        thread_turns(_create_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    turns_by_conv = defaultdict(list)
    loss_texts = defaultdict(str)
    columns = "conv_id", "turn", "role", "text"
    for conv_id, _, role, text in sorted(
        read_sample_rows(sample_dir, "conversations", *columns)
    ):
        turns_by_conv[conv_id].append(f"{role}\n{text}\n")
        loss_texts[conv_id] += text * (role == "assistant")

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    checksums_df = chat_template.compute_checksums(
        jobs.formatted_chats(spark, sample_dir)
    )
    assert collect_row_counts(checksums_df.drop("formatted_chars")) == Counter(
        (
            n,
            len(turns),
            hash_text("".join(turns)),
            len(loss_texts[n]),
            hash_text(loss_texts[n]),
        )
        for n, turns in turns_by_conv.items()
    )
