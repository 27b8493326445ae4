"""Store a corpus as one stream of token ids, in compressed bit or byte planes.

The stream is split into shards, one per write task, and each shard into blocks of a fixed number
of ids. A block is transposed to group the same bit or byte position of every id into a plane, and
each plane is compressed with zstandard. The output consists of two Parquet directories:

    <path>/blocks   shard, block, planes, and the document segments (`pieces`) in the block
    <path>/index    shard, block, start, n_ids, plane_bytes: each block's position in the stream

Spark commits the files, so task retries do not create duplicates. The index is written last.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellarsync.llm.rows import document_id, compute_group_offsets, text_or_empty
from cellarsync.llm.tokenizing import ID_TYPE, DocumentEncoder

BLOCK_IDS = 1 << 16

# `offset` is the shard-relative token offset of the block or, in `pieces`, of the document's start.
_BLOCK_SCHEMA = (
    "shard int, block int, offset long, n_ids int, plane_bytes array<int>, planes array<binary>, "
    "pieces array<struct<doc_id: long, offset: long, n_tokens: long>>"
)
_INDEX_SCHEMA = "shard int, block int, start long, n_ids int, plane_bytes array<int>"

# The planes are already compressed. Small row groups let readers skip to the requested block.
_BLOCK_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
}


@dataclass(frozen=True)
class TokenFiles:
    """The token stream at `path`. Ids are read back as little-endian unsigned 32-bit integers."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        encoder: DocumentEncoder,
        path: str,
        planes: Literal["byte", "bit"] = "byte",
        block_ids: int = BLOCK_IDS,
    ) -> "TokenFiles":
        """Encode `documents` (doc_id, text) and write them to a new directory, by ascending id.

        Every row is written, including duplicates. Null ids sort last, and ties are broken by text
        hash. A null text is treated as empty and encodes to just the end token. Long texts span as
        many blocks as needed. Other columns are ignored, and empty input produces no blocks.
        """
        spark = documents.sparkSession
        sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
        texts = documents.select(document_id(), text_or_empty())
        schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
        encode = partial(_encode_shard, encoder, planes, block_ids, schema)
        shards = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        shards.mapInArrow(encode, _BLOCK_SCHEMA).write.options(
            **_BLOCK_OPTIONS
        ).parquet(f"{path}/blocks")

        files = cls(spark, path)
        blocks = files._blocks()
        with_offsets = blocks.join(
            compute_group_offsets(blocks, "shard", col("n_ids")), "shard"
        )
        index = with_offsets.withColumn("start", expr("group_start + offset"))
        index.select(StructType.fromDDL(_INDEX_SCHEMA).names).write.parquet(
            f"{path}/index"
        )
        return files

    def index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start` offset in the stream, `n_tokens` and `ids`.

        Only documents that cross a block boundary are shuffled.
        """
        shard_offsets = (
            self.index().where("block = 0").selectExpr("shard", "start AS shard_start")
        )
        segments = (
            self._blocks()
            .select(
                "shard",
                col("offset").alias("low"),
                "n_ids",
                "pieces",
                _decode_block_ids(),
            )
            .select("shard", "low", "n_ids", "ids", inline("pieces"))
            .join(broadcast(shard_offsets), "shard")
            .select(
                "doc_id",
                expr("shard_start + offset").alias("start"),
                "n_tokens",
                _slice_block_ids(
                    expr("offset - low"), expr("offset + n_tokens - low")
                ).alias("ids"),
                "low",
                expr("offset >= low AND offset + n_tokens <= low + n_ids").alias(
                    "is_whole"
                ),
            )
        )
        sorted_segments = sort_array(collect_list(struct("low", "ids")))["ids"]
        reassembled = (
            segments.where("NOT is_whole")
            .groupBy("doc_id", "start", "n_tokens")
            .agg(
                aggregate(
                    sorted_segments, lit(b""), lambda acc, segment: concat(acc, segment)
                )
            )
        )
        return segments.where("is_whole").drop("low", "is_whole").union(reassembled)

    def between(self, start: int, stop: int) -> DataFrame:
        """Read the token range [start, stop) as one (`start`, `ids`) row per overlapping block.

        The index identifies the overlapping blocks, and only those are decompressed.
        """
        overlapping = self.index().where(
            f"start < {stop:d} AND start + n_ids > {start:d}"
        )
        block_key = struct("shard", "block")
        first, last = overlapping.agg(F.min(block_key), F.max(block_key)).first()
        if first is None:
            return overlapping.select("start", lit(b"").alias("ids"))
        blocks = self._blocks().where(
            f"(shard > {first.shard} OR shard = {first.shard} AND block >= {first.block}) AND "
            f"(shard < {last.shard} OR shard = {last.shard} AND block <= {last.block})"
        )
        with_offsets = blocks.join(
            overlapping.select("shard", "block", "start"), ["shard", "block"]
        )
        return with_offsets.select("start", "n_ids", _decode_block_ids()).select(
            greatest("start", lit(start)).alias("start"),
            _slice_block_ids(start - col("start"), stop - col("start")).alias("ids"),
        )

    def _blocks(self) -> DataFrame:
        return self.spark.read.schema(_BLOCK_SCHEMA).parquet(f"{self.path}/blocks")


def encode_planes(ids: np.ndarray, planes: Literal["byte", "bit"]) -> list[bytes]:
    """Encode ids as 4 byte or 32 bit planes, least significant first, each a zstandard frame."""
    columns = ids.view(np.uint8).reshape(len(ids), ID_TYPE.itemsize)
    if planes == "bit":
        columns = np.packbits(np.unpackbits(columns, axis=1, bitorder="little"), axis=0)
    return [zstandard.compress(plane.tobytes()) for plane in columns.T]


def decode_planes(planes: list[bytes], n_ids: int) -> bytes:
    decompressed = [
        np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes
    ]
    columns = np.column_stack(decompressed)
    if len(planes) > ID_TYPE.itemsize:
        columns = np.packbits(
            np.unpackbits(columns, axis=0)[:n_ids], axis=1, bitorder="little"
        )
    return columns.tobytes()


def _decode_block_ids() -> Column:
    @arrow_udf("binary")
    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for blocks, sizes in batches:
            for planes, n_ids in zip(blocks, sizes):
                yield pa.array([decode_planes(planes.as_py(), n_ids.as_py())])

    return decode("planes", "n_ids").alias("ids")


def _slice_block_ids(start: Column, stop: Column) -> Column:
    """Slice the block's ids to [start, stop), clamping the range to the block's bounds."""
    start = greatest(start, lit(0))
    stop = least(stop, col("n_ids"))
    byte_start = start * ID_TYPE.itemsize + 1
    byte_length = (stop - start) * ID_TYPE.itemsize
    return substring("ids", byte_start.cast("int"), byte_length.cast("int"))


def _encode_shard(
    encoder: DocumentEncoder,
    planes: Literal["byte", "bit"],
    block_ids: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    for block, (ids, segments) in enumerate(
        _iter_blocks(encoder.documents(batches), block_ids)
    ):
        compressed = encode_planes(ids, planes)
        row = (
            shard,
            block,
            block * block_ids,
            len(ids),
            list(map(len, compressed)),
            compressed,
            segments,
        )
        yield pa.record_batch([[value] for value in row], schema=schema)


def _iter_blocks(
    documents: Iterable[tuple[int, np.ndarray]], block_ids: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Yield each block's token ids, with the id, offset and length of each document it overlaps."""
    chunks, segments, offset = [], [], 0
    for doc_id, ids in documents:
        segment = (doc_id, offset, len(ids))
        while len(ids):
            remaining_capacity = block_ids - offset % block_ids
            chunks.append(ids[:remaining_capacity])
            segments.append(segment)
            offset = offset + len(chunks[-1])
            ids = ids[remaining_capacity:]
            if offset % block_ids == 0:
                yield np.concatenate(chunks), segments
                chunks, segments = [], []
    if chunks:
        yield np.concatenate(chunks), segments
