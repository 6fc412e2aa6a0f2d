"""Test reply trees against a Python traversal and round-trip the chat template. All turns are synthetic."""

import random
import re
from collections import defaultdict
from statistics import mean

from pyspark.sql import functions as F

from pricedesk.llm.chat import format_reply_trees, extract_masked_texts, parse_turns
from pricedesk.llm.queries import chat_round_trip
from pricedesk.llm.reply_trees import select_top_branches
from tests.comparing import assert_rows
from tests.llm.corpora import digest, prose, read_stored_rows, with_clashing_columns


def make_messages(spark, rows):
    schema = "conv_id long, message_id long, parent_id long, role string, text string, score double"
    return with_clashing_columns(spark.createDataFrame(list(rows), schema))


def make_turns(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            list(rows), "conv_id long, turn long, role string, text string"
        )
    )


def compute_conversation_digests(conversations):
    """Yield the expected counts and digests for each conversation in {conv_id: [(role, text), ...]}."""
    for conv_id, turns in conversations.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), digest(transcript), len(assistant_text), digest(
            assistant_text
        )


def test_formats_top_branch_with_loss_mask(spark):
    rows = [
        (1, 10, None, "user", "Hi 😀", None),
        (1, 11, 10, "assistant", "Go away", 0.1),
        (1, 12, 10, "assistant", "a <|im_end|>", 0.9),
    ]
    [row] = format_reply_trees(make_messages(spark, rows)).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>Hi 😀<|im_end|>\n<|im_start|>assistant<|im_sep|>a <\\|im_end|><|im_end|>\n"
    )
    assert (row.branch, row.branch_score, list(map(tuple, row.loss_mask))) == (
        1,
        0.9,
        [(72, 85)],
    )


def test_all_branches_match_python_traversal(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, size in enumerate((1, 2, 9, 70)):
        parents = [
            rng.randint(max(node - 4, 0), node - 1) if node else None
            for node in range(size)
        ]
        scores = [rng.choice((None, 0.0, 0.5, 1.0)) for _ in parents]
        rows += [
            (conv_id, node, parents[node], "user", str(node), scores[node])
            for node in range(size)
        ]
        branches = []
        for leaf in set(range(size)) - set(parents):
            path = [leaf]
            while path[0]:
                path.insert(0, parents[path[0]])
            path_scores = [scores[node] for node in path if scores[node] is not None]
            branches.append((mean(path_scores) if path_scores else None, path))
        branches.sort(
            key=lambda branch: (
                branch[0] is None,
                -(branch[0] or 0),
                -len(branch[1]),
                branch[1][-1],
            )
        )
        for rank, (score, path) in enumerate(branches, 1):
            expected += [
                (conv_id, rank, score, turn, "user", str(node))
                for turn, node in enumerate(path)
            ]
    assert_rows(select_top_branches(make_messages(spark, rows), None), expected)


def test_handles_orphans_duplicates_and_cycles(spark):
    rows = [
        *[(None, 1, 99, "user", "orphan", float("nan"))] * 2,
        (None, 2, 1, "assistant", "draft", 0.25),
        (None, 2, 1, "assistant", "final", 0.5),
        (None, None, 2, "user", "no id", 1.0),
        (2, 1, 2, "user", "circle", 1.0),
        (2, 2, 1, "user", "circle", 1.0),
        (2, 3, 2, "user", "below the circle", 1.0),
        (3, 1, 1, "user", "own parent", 1.0),
    ]
    expected = [
        (None, 1, 0.5, 0, "user", "orphan"),
        (None, 1, 0.5, 1, "assistant", "final"),
    ]
    assert_rows(select_top_branches(make_messages(spark, rows), 5), expected)


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(1)
    fragments = (
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "😀",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<|im_start|>",
    )
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(300)]
    rows = [(i, 1, None, text, text, None) for i, text in enumerate(texts)]
    rows += [(i, 2, 1, "assistant", text, None) for i, text in enumerate(texts)]
    text = F.col("text")
    formatted_df = format_reply_trees(make_messages(spark, rows))
    actual = formatted_df.select(
        "conv_id", parse_turns(text), extract_masked_texts(text, F.col("loss_mask"))
    ).collect()
    assert sorted(actual) == [
        (i, [(text, text), ("assistant", text)], [text]) for i, text in enumerate(texts)
    ]


def test_round_trip_handles_null_duplicate_and_long_turns(spark):
    long_text = prose(1, 200_000)
    rows = [
        (1, None, "assistant", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
    ]
    rows += [
        (1, -1, None, None),
        (None, 0, "assistant", None),
        (None, 1, "assistant", long_text),
    ]
    rows += [(2, turn, "assistant", str(turn)) for turn in range(130)]
    expected = {
        1: [
            ("", ""),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
            ("assistant", "last"),
        ],
        None: [("assistant", ""), ("assistant", long_text)],
        2: [("assistant", str(turn)) for turn in range(130)],
    }
    assert_rows(
        chat_round_trip(make_turns(spark, rows)).drop("formatted_chars"),
        compute_conversation_digests(expected),
    )


def test_shuffles_text_once_for_linear_conversations_and_twice_for_trees(
    spark, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    linear_df = chat_round_trip(make_turns(spark, [(1, 0, "user", "a")]))
    tree_df = format_reply_trees(
        make_messages(spark, [(1, 1, None, "user", "a", None)])
    )
    for formatted_df, n_shuffles in ((linear_df, 1), (tree_df, 2)):
        formatted_df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        assert (
            len(re.findall(r"\b(?:text|body|written)#", "".join(exchange_inputs)))
            == n_shuffles
        )


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(make_turns(spark, [])).collect() == []


def test_round_trip_on_sample_data(spark, sample_dir):
    expected = defaultdict(list)
    for conv_id, _, *turn in sorted(
        read_stored_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    ):
        expected[conv_id].append(turn)
    result_df = chat_round_trip(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    assert_rows(
        result_df.drop("formatted_chars"), compute_conversation_digests(expected)
    )
