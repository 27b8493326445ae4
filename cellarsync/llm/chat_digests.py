"""Checksums of parsed chat transcripts, for round-trip validation against their source."""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cellarsync.llm.chat_format import extract_span_texts, parse_turns

_DIGESTS_PER_BATCH = 1024


def digest_transcripts(transcripts: DataFrame) -> DataFrame:
    """Return one row of checksums per conv_id and branch in the `format_conversations` output.

    `turns_sha256` hashes the role and text of each of the `n_turns` turns, each followed by a
    newline. `loss_sha256` hashes the `loss_chars` unescaped code points under the loss mask, and
    `formatted_chars` is the length of the transcript. Empty input produces empty output.

    Partial SHA-256 digests cannot be merged, so the parts of a transcript are streamed through one
    task in order, a batch at a time. Single-row transcripts are hashed without a shuffle.
    """
    transcript = col("transcript")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed = transcripts.withColumn("turns", parse_turns(transcript)).select(
        "conv_id",
        "branch",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        array_join(lines, "").alias("said"),
        array_join(extract_span_texts(transcript, col("loss_spans")), "").alias(
            "trained"
        ),
        length(transcript).cast("bigint").alias("formatted_chars"),
    )
    single_row_digests = parsed.where("part IS NULL").select(
        "conv_id",
        "branch",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    schema = to_arrow_schema(single_row_digests.schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for digests in batched(_digest_branches(rows), _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(digests, schema)

    parts = parsed.where("part IS NOT NULL").repartition("conv_id", "branch")
    sorted_parts = parts.sortWithinPartitions("conv_id", "branch", "part")
    return single_row_digests.union(
        sorted_parts.mapInArrow(digest_partition, single_row_digests.schema)
    )


def _digest_branches(rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, branch), parts in groupby(rows, itemgetter("conv_id", "branch")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = Counter()
        for part in parts:
            turns_hash.update(part["said"].encode())
            loss_hash.update(part["trained"].encode())
            totals.update(
                n_turns=part["n_turns"],
                loss_chars=len(part["trained"]),
                formatted_chars=part["formatted_chars"],
            )
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, "branch": branch, **totals, **digests}
