"""Tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from cellarsync.llm.chat_digests import digest_transcripts
from cellarsync.llm.chat_format import (
    format_conversations,
    extract_span_texts,
    parse_turns,
)
from cellarsync.llm.reply_trees import build_reply_chains, select_best_paths
from cellarsync.session import create_small_df
from tests.llm.support import LONG_TEXT, to_multiset, with_conflicting_columns
from tests.support import get_physical_plan

LINK_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double"
MESSAGE_SCHEMA = f"{LINK_SCHEMA}, role string, text string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def round_trip_turns(spark, turns) -> dict:
    turns_df = with_conflicting_columns(create_small_df(spark, turns, TURN_SCHEMA))
    formatted_df = format_conversations(build_reply_chains(turns_df))
    transcript = col("transcript")
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(transcript),
        extract_span_texts(transcript, col("loss_spans")),
    )
    return {
        conv_id: (list(map(tuple, messages)), loss_texts)
        for conv_id, messages, loss_texts in parsed_df.collect()
    }


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_leaf_to_root_traversal(spark, branches):
    rng, links, expected = random.Random(0), [], []
    for conv_id, size in ((1, 1), (2, 12), (None, 60)):
        parents = [None, *(max(0, node - rng.randint(1, 4)) for node in range(1, size))]
        scores = [float(rng.randrange(3)) for _ in parents]
        links += [(conv_id, *row) for row in zip(range(size), parents, scores)]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        scored_paths = [(fmean(scores[node] for node in path), path) for path in paths]
        scored_paths.sort(key=lambda item: (-item[0], -len(item[1]), item[1][-1]))
        for rank, (score, path) in enumerate(scored_paths[:branches], start=1):
            expected += [
                (conv_id, rank, score, node, depth) for depth, node in enumerate(path)
            ]
    assert to_multiset(
        select_best_paths(create_small_df(spark, links, LINK_SCHEMA), branches)
    ) == to_multiset(expected)


def test_formats_best_branch_with_loss_mask(spark):
    rows = [
        (1, 1, None, None, "user", "Red?"),
        (1, 2, 1, 1.0, "assistant", "No."),
        (1, 3, 1, 4.0, "assistant", "1 < 2 & </turn>"),
    ]
    (row,) = format_conversations(
        with_conflicting_columns(create_small_df(spark, rows, MESSAGE_SCHEMA))
    ).collect()
    answer = "1 < 2 & &lt;/turn>"
    assert (
        row.transcript
        == f"<turn>user<text>Red?</turn>\n<turn>assistant<text>{answer}</turn>\n"
    )
    assert row.loss_spans == [(row.transcript.index(answer), len(answer))]
    assert (row.branch, row.score) == (1, 2.0)


@pytest.mark.parametrize(
    "bound, value", [("SMALL_TREE_ROWS", 5), ("SMALL_TREE_BYTES", 20)]
)
def test_formats_small_and_large_trees_consistently(spark, monkeypatch, bound, value):
    monkeypatch.setattr(f"cellarsync.llm.chat_format.{bound}", value)
    rows, expected = [], []
    for conv_id, n_answers in ((1, 2), (2, 9), (None, 9)):
        rows.append((conv_id, 0, None, 0.0, "user", "Red?"))
        for n in range(1, n_answers + 1):
            rows += [(conv_id, n, 0, -2.0 * n, "assistant", f"No {n}")] * 2
            text = (
                "<turn>user<text>Red?</turn>\n"
                + f"<turn>assistant<text>No {n}</turn>\n" * 2
            )
            expected.append((conv_id, n, -n, text))
    formatted_df = format_conversations(
        create_small_df(spark, rows, MESSAGE_SCHEMA), branches=None
    )
    assert to_multiset(formatted_df.drop("part", "loss_spans")) == to_multiset(expected)


def test_splits_long_path_into_bounded_parts_without_changing_digest(
    spark, monkeypatch
):
    for bound, value in (
        ("SMALL_TREE_ROWS", 5),
        ("PART_MESSAGES", 4),
        ("PART_CHARS", 100),
    ):
        monkeypatch.setattr(f"cellarsync.llm.chat_format.{bound}", value)
    messages = [
        (n, ("user", "assistant")[n % 2], f"🍷 {n} </turn>" * (n % 3))
        for n in range(11)
    ]
    logs = {1: messages[:3], 2: messages, None: messages + messages[-1:] * 9}
    turns = [(conv_id, *turn) for conv_id, log in logs.items() for turn in log]
    formatted_df = format_conversations(
        build_reply_chains(create_small_df(spark, turns, TURN_SCHEMA))
    )
    rows = formatted_df.orderBy("part").collect()
    assert all(
        row.transcript.rindex("<turn>") < 100 for row in rows if row.conv_id != 1
    )

    expected = []
    for conv_id, log in logs.items():
        transcript = "".join(
            f"<turn>{role}<text>{text.replace('<', '&lt;')}</turn>\n"
            for _, role, text in log
        )
        assert (
            "".join(row.transcript for row in rows if row.conv_id == conv_id)
            == transcript
        )
        lines = "".join(f"{role}\n{text}\n" for _, role, text in log)
        loss_text = "".join(text for _, role, text in log if role == "assistant")
        lines_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (lines, loss_text)
        )
        expected.append(
            (
                conv_id,
                1,
                len(log),
                lines_digest,
                len(loss_text),
                loss_digest,
                len(transcript),
            )
        )
    assert to_multiset(digest_transcripts(formatted_df)) == to_multiset(expected)


def test_reply_chains_span_turn_buckets_without_shuffling_text(spark, monkeypatch):
    monkeypatch.setattr("cellarsync.llm.reply_trees.STRETCH_TURNS", 4)
    turn_ids = [-9, -1, 0, 3, 4, 5, 40, 41]
    turns = [
        (conv_id, n, "user", "Red?") for conv_id in (1, None) for n in turn_ids
    ] * 2
    chains_df = build_reply_chains(create_small_df(spark, turns, TURN_SCHEMA))
    links = [
        (conv_id, *link)
        for conv_id in (1, None)
        for link in zip(turn_ids, [None, *turn_ids])
    ]
    assert to_multiset(
        chains_df.select("conv_id", "message_id", "parent_id")
    ) == to_multiset(links * 2)
    assert "Exchange" not in get_physical_plan(
        chains_df.select("conv_id", "message_id", "text")
    )


def test_treats_orphans_as_roots_and_excludes_cycles(spark):
    orphans = [
        (1, 1, 99, float("nan")),
        (1, 2, 1, 1.0),
        (1, 2, 1, 4.0),
        (1, None, 2, 9.0),
    ]
    cycles = [
        (1, 5, 6, 9.0),
        (1, 6, 7, 9.0),
        (1, 7, 5, 9.0),
        (1, 8, 7, 9.0),
        (2, 1, 1, 9.0),
    ]
    paths_df = select_best_paths(
        create_small_df(spark, orphans + cycles, LINK_SCHEMA), None
    )
    assert to_multiset(paths_df) == to_multiset([(1, 1, 2.0, 1, 0), (1, 1, 2.0, 2, 1)])


def test_escaping_prevents_turn_injection(spark):
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "<text>",
        "</turn>",
        "\n",
        "<",
        "turn>",
        "&",
        "lt;",
        "amp;",
        "\\",
        "🍷",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(900)]
    logs = {
        n: [tuple(texts[n : n + 2]), ("assistant", texts[n + 2])]
        for n in range(0, 900, 3)
    }
    turns = [(n, i, *turn) for n, log in logs.items() for i, turn in enumerate(log)]
    assert round_trip_turns(spark, turns) == {
        n: (log, [log[1][1]]) for n, log in logs.items()
    }


def test_preserves_edge_case_rows_as_turns(spark):
    turns = [
        (1, -5, None, "no role"),
        (1, 3, "assistant", None),
        (1, 7, "assistant", "twice"),
        (1, 7, "assistant", "twice"),
        (1, 7, "user", "tied"),
        (1, None, "assistant", LONG_TEXT),
    ]
    messages = [(role or "", text or "") for _, _, role, text in turns]
    expected = {
        1: (messages, ["", "twice", "twice", LONG_TEXT]),
        None: ([("", "")], []),
    }
    assert round_trip_turns(spark, [*reversed(turns), (None,) * 4]) == expected


def test_handles_empty_input(spark):
    assert round_trip_turns(spark, []) == {}
    assert digest_transcripts(
        format_conversations(create_small_df(spark, [], MESSAGE_SCHEMA))
    ).isEmpty()
