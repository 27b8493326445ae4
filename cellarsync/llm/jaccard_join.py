"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Sketch each text once, and deduplicate texts with identical shingle sets to one representative.
2. Treat representatives that share a MinHash band as candidates, and prune them by signature alone.
3. Shuffle only the remaining candidates' texts, and compute their exact similarity.
4. Count links in the task that finds them, and derive the classes from a spanning forest.

Steps 2 and 3 are tiled: a large group is split into blocks, and each task compares two blocks.
Groups are never capped or collected into one task, and pairs are never materialised as rows.
Exact duplicates take linear time, as do near-duplicates that `cliques` proves are pairwise linked.
A group of m texts with k outside its clique takes k * m comparisons, distributed across its tiles.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from cellarsync.llm.cliques import find_cliques
from cellarsync.llm.components import connected_components, merge_labels
from cellarsync.llm.minhash import BayesianMinHash, Overlaps
from cellarsync.llm.rows import document_id, text_or_empty
from cellarsync.llm.words import slice_by_weight, split_text_batches
from cellarsync.operators.bitmaps import split_by_keys
from cellarsync.operators.keyed import latest_per_key
from cellarsync.session import checkpoint_df

# Target documents per block, and the approximate byte limit for blocks that include text.
BLOCK_ROWS = 1024
BLOCK_BYTES = 2 << 20

_PAIRS_AT_ONCE = 1 << 17

_SKETCH = (
    "doc_id long, text_hash long, fingerprint binary, signature binary, n_bytes long"
)
_MEETING = "doc_id long, copies long, clique long, block long, other_block long"


def jaccard_join(
    documents: DataFrame, method: BayesianMinHash = BayesianMinHash()
) -> DataFrame:
    """Cluster near-duplicate `documents` (doc_id, text) and return one row per `doc_id`.

    `n_links` is the number of other documents linked to it, including exact duplicates. `class_id`
    is the minimum id in its connected component. `n_rows` is the number of input rows with its id;
    these are treated as one document, using the text with the highest hash.

    Rows with a null id are dropped and other columns are ignored. Null and blank texts are
    duplicates of each other, and a text shorter than a shingle links only to texts with the same
    words. Texts are never truncated, the threshold is inclusive, and empty input returns no rows.
    """
    texts = documents.select(document_id(), text_or_empty()).filter(
        "doc_id IS NOT NULL"
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sketches = checkpoint_df(_compute_sketches(texts, method))
    representatives = checkpoint_df(
        sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            F.max("n_bytes").alias("n_bytes"),
            first("signature").alias("signature"),
        )
    )
    candidates = _find_lsh_candidates(representatives, method)
    large_groups = checkpoint_df(
        _assign_blocks(candidates).filter("n_blocks > 1").drop("buckets", "signature")
    )
    cliques = checkpoint_df(find_cliques(_join_texts(large_groups, texts), method))
    entries = _build_bucket_entries(candidates, cliques)
    partner_blocks = checkpoint_df(_find_partner_blocks(entries, method))
    verified = checkpoint_df(_verified(_join_texts(partner_blocks, texts), method))
    links = verified.unionByName(cliques.withColumnRenamed("clique", "leader"))

    roots = connected_components(links.select("doc_id", "leader"))
    partial_results = (
        representatives.selectExpr(
            "doc_id", "fingerprint", "doc_id AS root", "copies - 1 AS n_links"
        )
        .unionByName(links.select("doc_id", "n_links"), allowMissingColumns=True)
        .unionByName(roots.toDF("doc_id", "root"), allowMissingColumns=True)
    )
    classes = partial_results.groupBy("doc_id").agg(
        F.max("fingerprint").alias("fingerprint"),
        F.min("root").alias("class_id"),
        F.sum("n_links").alias("n_links"),
    )
    joined = sketches.join(classes.drop("doc_id"), "fingerprint")
    return joined.select("doc_id", "class_id", "n_links", "n_rows")


def drop_near_duplicates(
    documents: DataFrame, method: BayesianMinHash = BayesianMinHash()
) -> DataFrame:
    """Keep one row per class (the minimum id) and every null-id row, preserving all columns."""
    classes = jaccard_join(documents, method)
    duplicates = checkpoint_df(classes.filter("doc_id <> class_id OR n_rows > 1"))
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    rows = documents.select(document_id(), text_hash, struct("*").alias("row"))
    possible_duplicates, unique_rows = split_by_keys(
        rows, col("doc_id"), duplicates.select("doc_id")
    )
    representatives = possible_duplicates.join(
        duplicates.filter("doc_id <> class_id"), "doc_id", "left_anti"
    )
    return unique_rows.unionByName(_deduplicate_by_id(representatives)).select("row.*")


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["doc_id"], ["text_hash"])


def _compute_sketches(texts: DataFrame, method: BayesianMinHash) -> DataFrame:
    sketch = struct("text_hash", "fingerprint", "signature", "n_bytes")
    return (
        texts.mapInArrow(partial(_sketch_texts, method), _SKETCH)
        .groupBy("doc_id")
        .agg(F.max(sketch).alias("sketch"), count("*").alias("n_rows"))
        .select(
            "doc_id",
            "n_rows",
            "sketch.fingerprint",
            "sketch.signature",
            "sketch.n_bytes",
        )
    )


def _find_lsh_candidates(
    representatives: DataFrame, method: BayesianMinHash
) -> DataFrame:
    """Find documents sharing LSH buckets, with those `buckets` and their minimum id as `anchor`."""
    band_values = substring(
        "signature", col("band") * method.band_width + 1, method.band_width
    )
    entries = representatives.withColumn(
        "band", explode(lit(list(range(method.bands))))
    ).select("doc_id", "band", xxhash64("band", band_values).alias("bucket"))
    shared_buckets = checkpoint_df(
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("doc_id").alias("anchor"))
        .filter("size > 1")
    )
    buckets = collect_list(struct("band", "bucket", "size")).alias("buckets")
    return checkpoint_df(
        entries.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(F.min("anchor").alias("anchor"), buckets)
        .join(representatives.drop("fingerprint"), "doc_id")
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each text to a verification `block`. Similar texts usually share an anchor."""
    size_in_blocks = greatest(count("*") / BLOCK_ROWS, F.sum("n_bytes") / BLOCK_BYTES)
    large_groups = checkpoint_df(
        candidates.groupBy("anchor")
        .agg(ceil(size_in_blocks).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    part = pmod(xxhash64("doc_id"), coalesce("n_blocks", lit(1)))
    joined = candidates.join(large_groups, "anchor", "left")
    return joined.withColumns({"part": part, "block": xxhash64("anchor", part)})


def _join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_texts, _ = split_by_keys(texts, col("doc_id"), df.select("doc_id"))
    return df.join(_deduplicate_by_id(candidate_texts).drop("text_hash"), "doc_id")


def _build_bucket_entries(candidates: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return one row per candidate and bucket, with the `largest_clique` and its size `n_inside`.

    Each clique gets dedicated blocks. A candidate outside all cliques is a singleton clique.
    """
    largest_cliques = checkpoint_df(
        candidates.join(cliques, "doc_id")
        .select("clique", explode("buckets.bucket").alias("bucket"))
        .groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.max("count").alias("n_inside"),
            max_by("clique", "count").alias("largest_clique"),
        )
    )
    regrouped = candidates.join(cliques, "doc_id", "left").withColumns(
        {"anchor": xxhash64("anchor", "clique"), "clique": coalesce("clique", "doc_id")}
    )
    entries = _assign_blocks(regrouped).select(
        "doc_id", "copies", "clique", "block", "signature", inline("buckets")
    )
    possible_matches, unmatched = split_by_keys(
        entries, col("bucket"), largest_cliques.select("bucket")
    )
    return possible_matches.join(largest_cliques, "bucket", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _find_partner_blocks(entries: DataFrame, method: BayesianMinHash) -> DataFrame:
    """For each candidate, find the blocks containing a partner that passes signature pruning.

    A bucket's largest clique occupies its last parts, which are compared only with the parts
    outside that clique.
    """
    in_clique = col("clique") == col("largest_clique")
    clique_size = zeroifnull("n_inside")
    n_other_parts = ceil((col("size") - clique_size) / BLOCK_ROWS)
    n_clique_parts = ceil(clique_size / BLOCK_ROWS)
    id_hash = xxhash64("doc_id")
    part = when(in_clique, n_other_parts + pmod(id_hash, n_clique_parts)).otherwise(
        pmod(id_hash, n_other_parts)
    )
    n_tiles = when(in_clique, n_other_parts).otherwise(n_other_parts + n_clique_parts)
    replicated = entries.filter(n_tiles > 0).select(
        "*", part.alias("part"), explode(sequence(lit(0), n_tiles - 1)).alias("other")
    )
    member = expr(
        "struct(part > other AS is_second, doc_id, copies, clique, block, signature)"
    )
    low = least("part", "other").alias("low")
    high = greatest("part", "other").alias("high")
    return (
        replicated.groupBy("bucket", "band", low, high)
        .agg(sort_array(collect_list(member)).alias("members"))
        .selectExpr("band", "low = high AS is_one_block", "members")
        .mapInArrow(partial(_prune_tiles, method), _MEETING)
        .distinct()
    )


def _verified(meetings: DataFrame, method: BayesianMinHash) -> DataFrame:
    """Verify candidate pairs and return `n_links` and `leader` per tile and linked document.

    `leader` is the minimum id reachable within the tile. Each pair belongs to exactly one tile,
    defined by its two blocks, so no link is counted twice. Links within a clique have already been
    counted and are skipped.
    """
    low = least("block", "other_block")
    high = greatest("block", "other_block")

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(method, tile)

    tiles = meetings.groupBy(low.alias("low"), high.alias("high"))
    return tiles.applyInArrow(verify, "doc_id long, leader long, n_links long")


def _sketch_texts(
    method: BayesianMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingle_sets = method.shingle_sets(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
            ],
            "signature": [
                signature.tobytes() for signature in method.signatures(shingle_sets)
            ],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
        }
        yield pa.record_batch(columns)


def _prune_tiles(
    method: BayesianMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.list_value_length(batch["members"]).to_numpy(), 4 * BLOCK_ROWS
        ):
            yield from _prune_pairs(method, batch[row_slice])


def _prune_pairs(
    method: BayesianMinHash, tiles: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    members = pa.RecordBatch.from_struct_array(tiles["members"].flatten())
    tile_indices = pc.list_parent_indices(tiles["members"]).to_numpy()
    bands = tiles["band"].to_numpy()[tile_indices]
    signatures = np.frombuffer(b"".join(members["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(members), -1)
    blocks, block_indices = np.unique(members["block"], return_inverse=True)
    is_one_block = np.asarray(tiles["is_one_block"])[tile_indices]
    is_second = np.asarray(members["is_second"])
    cliques = np.asarray(members["clique"])
    for left, right in _iter_candidate_pairs(
        tile_indices, is_second, is_one_block, cliques
    ):
        is_first_collision = method.meet_first_in(bands[left], signatures, left, right)
        left, right = method.surviving(
            signatures, left[is_first_collision], right[is_first_collision]
        )
        packed_pairs = np.concatenate(
            [left << 32 | block_indices[right], right << 32 | block_indices[left]]
        )
        rows, other_block_indices = np.divmod(np.unique(packed_pairs), 1 << 32)
        matched = members.select(["doc_id", "copies", "clique", "block"]).take(rows)
        yield matched.append_column(
            "other_block", pa.array(blocks[other_block_indices])
        )


def _verify_tile(method: BayesianMinHash, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("block")
    ids, copies, cliques, block, other_block = (
        tile[name].to_numpy()
        for name in ("doc_id", "copies", "clique", "block", "other_block")
    )
    shingle_sets = method.shingle_sets_in_runs(tile["text"])
    signatures = method.signatures(shingle_sets)
    overlaps = Overlaps.of(shingle_sets)
    n_links = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for left, right in _iter_candidate_pairs(
        np.zeros_like(ids), block > other_block, block == other_block, cliques
    ):
        left, right = method.surviving(signatures, left, right)
        is_linked = overlaps.similarities(left, right) >= method.threshold
        left, right = left[is_linked], right[is_linked]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        labels = merge_labels(labels, left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    result = pa.table({"doc_id": ids, "leader": min_ids[labels], "n_links": n_links})
    return result.filter(n_links > 0)


def _iter_candidate_pairs(
    tile_indices: np.ndarray,
    is_second: np.ndarray,
    is_one_block: np.ndarray,
    cliques: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs to compare in bounded batches. Rows must be sorted by tile and block.

    In a single-block tile, each row is paired with all later rows; in a two-block tile, rows of the
    first block are paired with those of the second. Pairs within the same clique are skipped.
    """
    rows = np.arange(len(tile_indices))
    side_keys = 2 * tile_indices + is_second
    partner_starts = np.where(
        is_one_block, rows + 1, np.searchsorted(side_keys, side_keys, "right")
    )
    counts = np.searchsorted(tile_indices, tile_indices, "right") - partner_starts
    for row_slice in slice_by_weight(counts, _PAIRS_AT_ONCE):
        left = np.repeat(rows[row_slice], counts[row_slice])
        offsets = partner_starts[row_slice] - (
            np.cumsum(counts[row_slice]) - counts[row_slice]
        )
        right = np.arange(len(left)) + np.repeat(offsets, counts[row_slice])
        is_cross_clique = cliques[left] != cliques[right]
        yield left[is_cross_clique], right[is_cross_clique]
