"""Format the best paths of reply trees as chat transcripts with a loss mask, and parse them back.

Each turn is serialised as `<turn>ROLE<text>TEXT</turn>` followed by a newline. Within a role or
text, the `<` of those three markers is escaped as `&lt;`, and the `&` of `&lt;` and `&amp;` as
`&amp;`. This prevents turn injection, leaves all other characters unchanged, and is lossless.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    inline,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from cellarsync.llm.reply_trees import select_best_paths, tree_key
from cellarsync.llm.rows import text_or_empty
from cellarsync.operators.bitmaps import split_by_keys
from cellarsync.session import checkpoint_df

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

# A tree within both limits is processed by one task, so its texts are shuffled once. A larger tree
# is partitioned by message and then by path, which takes two shuffles.
SMALL_TREE_ROWS = 1024
SMALL_TREE_BYTES = 4 << 20

# Limits per transcript part: the number of messages, and the code points before its last turn.
PART_MESSAGES = 1024
PART_CHARS = 1 << 20


def format_conversations(
    messages: DataFrame,
    branches: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each selected path as conv_id, branch, score, `part`, `transcript` and `loss_spans`.

    `messages` needs role and text in addition to the columns required by `select_best_paths`,
    which defines how paths are selected. Each span locates the text of a turn whose role is in
    `trained_roles`, as a zero-based `start` and a `length` in code points of the transcript. Null
    roles and texts are treated as empty. Every row of a message becomes a turn, including
    duplicates, ordered by role and text. Other columns are ignored.

    Texts are never truncated, and empty input returns no rows. A path in a small tree produces one
    row with a null `part`. A path in a large tree may be too long for a single value, so it
    produces one or more rows of complete turns, each with its own spans. Concatenate them in
    ascending `part` order to get the full transcript.
    """
    paths = checkpoint_df(
        select_best_paths(messages, branches).select(tree_key(), "*").drop("conv_id")
    )
    texts = messages.select(
        tree_key(), "message_id", text_or_empty("role"), text_or_empty()
    )
    large_trees = checkpoint_df(
        texts.groupBy("tree")
        .agg(count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes"))
        .filter((col("rows") > SMALL_TREE_ROWS) | (col("bytes") > SMALL_TREE_BYTES))
        .select("tree")
    )
    large_tree_texts, small_tree_texts = split_by_keys(texts, col("tree"), large_trees)
    large_tree_paths, small_tree_paths = split_by_keys(paths, col("tree"), large_trees)
    large_tree_turns = large_tree_paths.join(large_tree_texts, ["tree", "message_id"])
    small_tree_turns = _attach_texts_by_tree(small_tree_paths, small_tree_texts)
    full_transcripts = _build_transcripts(
        _add_turn_markup(small_tree_turns), trained_roles
    )
    parts = _build_transcripts(
        _split_into_parts(_add_turn_markup(large_tree_turns)),
        trained_roles,
        "stretch",
        "piece",
    )
    parts = parts.withColumn(
        "part", expr("coalesce(shiftleft(stretch, 32) + piece, 0)")
    )
    return parts.unionByName(full_transcripts, allowMissingColumns=True).select(
        "tree.conv_id", "branch", "score", "part", "transcript", "loss_spans"
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, TEXT_START, 1), TURN_START, -1)
        text = substring_index(turn, TEXT_START, -1)
        return struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return transform(array_remove(split(transcript, TURN_END), ""), parse_turn)


def extract_span_texts(transcript: Column, loss_spans: Column) -> Column:
    """Extract the original, unescaped text of each span."""

    # Spark's substring scans from the start of the text on every call, which is quadratic here.
    @arrow_udf("array<string>")
    def slice_spans(transcripts: pa.Array, spans: pa.Array) -> pa.Array:
        span_texts = [
            [text[span["start"] : span["start"] + span["length"]] for span in row_spans]
            for text, row_spans in zip(
                (value.as_py() for value in transcripts), spans.to_pylist()
            )
        ]
        return pa.array(span_texts, pa.list_(pa.string()))

    return transform(slice_spans(transcript, loss_spans), unescaped)


def escape_markup(text: Column) -> Column:
    amp_escaped = regexp_replace(text, "&(?=lt;|amp;)", "&amp;")
    return regexp_replace(amp_escaped, "<(?=turn>|text>|/turn>)", "&lt;")


def unescaped(text: Column) -> Column:
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def _attach_texts_by_tree(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per text and path position. Unlike a join, this partitions by tree alone."""
    path_position = struct("branch", "score", "position").alias("place")
    combined = texts.unionByName(
        paths.select("tree", "message_id", path_position), allowMissingColumns=True
    )
    path_positions = collect_list("place").over(
        Window.partitionBy("tree", "message_id")
    )
    with_positions = (
        combined.repartition("tree")
        .withColumn("places", path_positions)
        .filter("place IS NULL")
    )
    return with_positions.select("tree", "role", "text", inline("places"))


def _add_turn_markup(turns: DataFrame) -> DataFrame:
    header = concat(lit(TURN_START), escape_markup(col("role")), lit(TEXT_START))
    with_markup = turns.withColumns(
        {"head": header, "body": escape_markup(col("text"))}
    )
    return with_markup.withColumn(
        "size", length("head") + length("body") + len(TURN_END)
    )


def _turn_end_offset(*part_cols: str) -> Column:
    """Return each turn's end offset in code points, relative to its part of the path."""
    turn_window = Window.partitionBy("tree", "branch", *part_cols).orderBy(
        "position", "role", "text"
    )
    return F.sum("size").over(turn_window.rowsBetween(Window.unboundedPreceding, 0))


def _split_into_parts(turns: DataFrame) -> DataFrame:
    """Split each path by message count (`stretch`), then by text length (`piece`)."""
    return (
        turns.withColumn("stretch", expr(f"position DIV {PART_MESSAGES}"))
        .withColumn("end", _turn_end_offset("stretch"))
        .withColumn("piece", expr(f"(end - size) DIV {PART_CHARS}"))
    )


def _build_transcripts(
    turns: DataFrame, trained_roles: Sequence[str], *part_cols: str
) -> DataFrame:
    rendered_turn = struct("end", concat("head", "body", lit(TURN_END)).alias("turn"))
    start = col("end") - len(TURN_END) - length("body")
    span = struct(start.alias("start"), length("body").alias("length"))
    spans = collect_list(when(col("role").isin(*trained_roles), span))
    return (
        turns.withColumn("end", _turn_end_offset(*part_cols))
        .groupBy("tree", "branch", *part_cols)
        .agg(
            first("score").alias("score"),
            array_join(sort_array(collect_list(rendered_turn))["turn"], "").alias(
                "transcript"
            ),
            sort_array(spans).alias("loss_spans"),
        )
    )
