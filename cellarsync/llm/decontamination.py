"""Detect benchmark items in training documents, allowing for word substitutions.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores the 0 positions.
Document seeds are joined with benchmark seeds. Each hit aligns a document with an item, and the
alignment is then verified word by word.

A size-capped Bloom filter drops documents without a likely hit during the scan. A benchmark that
saturates the filter sends more documents to the join but does not affect the results.

Each seed also carries a few hash bits of its flanking words, and the join drops hits with too many
flank mismatches. This avoids a join explosion on phrases common to many items and documents.
"""

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_distinct,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
)

from cellarsync.llm.rows import content_key, document_id
from cellarsync.llm.words import Words, group_into_lists, split_text_batches
from cellarsync.operators.bitmaps import anti_join_keys
from cellarsync.session import checkpoint_df

# Maximum number of benchmark seeds to broadcast; larger benchmarks use a shuffle join.
MAX_BROADCAST_SEEDS = 1_000_000

# Bloom filter size in 64-bit words: the cap and the allocation per seed. Each seed sets four bits
# in one word: its high bits select the word, and the six bits at each shift select a bit.
MAX_FILTER_WORDS = 1 << 23
_FILTER_WORDS_PER_SEED = 16
_BIT_SHIFTS = (16, 22, 28, 34)
_WORD_SHIFT = 40

# A seed's `flanks` field packs this many hash bits per flanking word, at these bit offsets.
_FLANK_BITS = 5
_FLANK_SHIFTS = range(0, 60, _FLANK_BITS)

_SEED = "struct<seed: long, position: int, flanks: long, inside: long, reach: int>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to detect overlaps.

    A document overlaps an item if `window` consecutive words of each differ in at most
    `substitutions` positions, or if it contains a shorter item with at most the same proportion of
    words substituted: by default one for items of 7 to 12 words, and none below that. Case and
    punctuation are ignored. For any two substitutions in 13 words, one of the default masks avoids
    both, so the defaults have no false negatives.

    Items shorter than `min_words` are skipped, and a warning reports the count. Increase it for
    benchmarks whose shortest items are common phrases.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    min_words: int = 1

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return masks for a `length`-word item; one matches wherever its substitutions fall."""
        if length < max(1, self.min_words):
            return ()
        if length >= self.window:
            return self.masks
        max_substitutions = self.substitutions * length // self.window
        if max_substitutions == 1 and length >= 4:
            # The zero skips a substitution in the middle third; any other falls outside the mask.
            half_mask = "1" * ((length - 1) // 3)
            return (f"{half_mask}0{half_mask}",)
        return ("1" * (length // (max_substitutions + 1)),)


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, method: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find every overlap between `documents` (doc_id, text) and `benchmark` (item_id, text).

    `first_word` (zero-based) and `n_words` locate the document span, in which `n_substituted` words
    differ. Duplicate rows in either table count once, null ids are preserved, null and empty texts
    never match, and other columns are ignored. Texts are searched in full regardless of length.
    If either table is empty, the result is empty.
    """
    overlaps = _compute_overlaps(documents, benchmark, method).distinct()
    return overlaps.select(col("key.id").alias("doc_id"), *overlaps.columns[1:])


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, method: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return doc_id, `contaminated`, `n_items` (items overlapped) and `longest_overlap` per row.

    Each row is evaluated on its own text, even if its id is null or duplicated. An empty benchmark
    flags no rows. See `find_overlaps` for other edge cases.
    """
    overlap_stats = (
        _compute_overlaps(documents, benchmark, method)
        .groupBy("key")
        .agg(
            count_distinct(struct("item_id")).alias("items"),
            F.max("n_words").alias("words"),
        )
    )
    return (
        documents.select(document_id(), _document_key(documents).alias("key"))
        .join(checkpoint_df(overlap_stats), "key", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS n_items",
            "coalesce(words, 0) AS longest_overlap",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, method: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item and return the rest unchanged."""
    contaminated_keys = checkpoint_df(
        _compute_overlaps(documents, benchmark, method).select("key").distinct()
    )
    return anti_join_keys(documents, _document_key(documents), contaminated_keys)


def _document_key(documents: DataFrame) -> Column:
    return content_key(documents["doc_id"].cast("bigint"), documents["text"])


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, method: SpacedSeeds
) -> DataFrame:
    items = _add_seeds(benchmark.select("item_id", "text").distinct(), method)
    masks = _collect_item_masks(items, method)
    is_short = f"length < {method.window}"
    max_substitutions = _max_substitutions_sql("length", method)
    item_seeds = items.selectExpr(
        "number", "size(words) AS length", "inline(seeds)"
    ).selectExpr(
        "number AS item",
        "seed",
        "position AS item_position",
        "flanks AS item_flanks",
        f"if({is_short}, inside, -1L) AS compared",
        f"if({is_short}, 0, reach - {method.window}) + {max_substitutions} AS leeway",
    )
    n_seeds = item_seeds.count()
    seed_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, n_seeds)
    )
    keyed_docs = documents.select(_document_key(documents).alias("key"), "text")
    candidates = _add_seeds(keyed_docs, method, masks, seed_filter)

    hinted_seeds = item_seeds.hint(
        "broadcast" if n_seeds <= MAX_BROADCAST_SEEDS else "merge"
    )
    hits = candidates.select("number", inline("seeds")).join(hinted_seeds, "seed")
    filtered_hits = hits.filter(_count_flank_mismatches() <= col("leeway"))
    alignments = filtered_hits.selectExpr(
        "number", "item", "position - item_position AS shift"
    ).distinct()
    # Spark's size estimate treats an array as a single element, so avoid broadcasting either side.
    item_words = items.selectExpr(
        "number AS item", "item_id", "words AS item_words"
    ).hint("merge")
    doc_words = candidates.select("number", "key", "words").hint("merge")
    return _verified(
        alignments.join(item_words, "item").join(doc_words, "number"), method
    )


def _collect_item_masks(items: DataFrame, method: SpacedSeeds) -> list[str]:
    """Collect the masks used by at least one item; documents are seeded with only these."""
    length = least(size("words"), lit(max(method.window, method.min_words)))
    length_counts = dict(items.groupBy(length).count().collect())
    if n_too_short := sum(
        n for length, n in length_counts.items() if not method.masks_for(length)
    ):
        warnings.warn(
            f"benchmark items too short to search: {n_too_short}", stacklevel=4
        )
    return list(_group_lengths_by_mask(length_counts, method))


def _group_lengths_by_mask(
    lengths: Iterable[int], method: SpacedSeeds
) -> dict[str, list[int]]:
    lengths_by_mask = {}
    for length in sorted(set(lengths)):
        for mask in method.masks_for(length):
            lengths_by_mask.setdefault(mask, []).append(length)
    return lengths_by_mask


def _max_substitutions_sql(length: str, method: SpacedSeeds) -> str:
    """Build the SQL expression for the substitutions allowed in a window or a shorter item."""
    return f"({method.substitutions} * least({length}, {method.window}) DIV {method.window})"


def _count_flank_mismatches() -> Column:
    """Return a lower bound on how many flanking words differ between the document and the item."""
    mismatch_bits = " | ".join(
        f"shiftright(flanks ^ item_flanks, {bit})" for bit in range(_FLANK_BITS)
    )
    low_bit_mask = sum(1 << shift for shift in _FLANK_SHIFTS)
    return expr(f"bit_count(({mismatch_bits}) & compared & {low_bit_mask}L)")


def _verified(lined_up: DataFrame, method: SpacedSeeds) -> DataFrame:
    """Verify each alignment word by word and return the overlapping spans.

    Item word i is compared with document word i + shift, for i in [`low`, `high`). `breaks` lists
    the mismatch positions, padded with sentinels at both ends. The words between a break and the
    one `substitutions` + 1 entries later form a maximal span within the substitution limit.
    """
    break_offset = method.substitutions + 1
    # Slice in a generator inside the join; otherwise Spark would copy the document for every hit.
    aligned_words_sql = "explode(array(slice(words, low + shift + 1, high - low)))"
    mismatches_sql = (
        "filter(sequence(low, high - 1), i -> item_words[i] <> facing[i - low])"
    )
    spans_sql = f"""filter(
        transform(
            sequence(0, size(differing)),
            i -> struct(breaks[i] + 1 AS start, breaks[i + {break_offset}] AS stop)),
        s -> s.stop - s.start >= {method.window}
            OR s.stop - s.start = item_length
                AND size(differing) <= {_max_substitutions_sql("item_length", method)})"""
    return (
        lined_up.selectExpr(
            "*",
            "size(item_words) AS item_length",
            "greatest(0, -shift) AS low",
            "least(size(item_words), size(words) - shift) AS high",
        )
        .selectExpr("*", f"{aligned_words_sql} AS facing")
        .selectExpr("*", f"{mismatches_sql} AS differing")
        .selectExpr(
            "*",
            f"array(low - 1) || differing || array_repeat(high, {break_offset}) AS breaks",
        )
        .selectExpr(
            "key",
            "item_id",
            "shift",
            "differing",
            f"explode(array({spans_sql})) AS alike",
        )
        .filter("size(alike) > 0")
        .selectExpr(
            "*", "alike[0].start AS start", "element_at(alike, -1).stop AS stop"
        )
        .selectExpr(
            "key",
            "item_id",
            "start + shift AS first_word",
            "stop - start AS n_words",
            "size(filter(differing, i -> i >= start AND i < stop)) AS n_substituted",
        )
    )


def _add_seeds(
    df: DataFrame,
    method: SpacedSeeds,
    masks: Iterable[str] = (),
    seed_filter: Broadcast | None = None,
) -> DataFrame:
    """Replace the text with hashed `words` and `seeds`, and add a unique row id as `number`.

    Benchmark items use the masks for their length. Documents use `masks` and are kept only if they
    have a seed in `seed_filter`.
    """
    key_name, key_type = df.dtypes[0]
    schema = f"{key_name} {key_type}, words array<long>, seeds array<{_SEED}>"
    with_seeds = df.mapInArrow(
        partial(_compute_seed_batches, method, masks, seed_filter), schema
    )
    return checkpoint_df(with_seeds.withColumn("number", monotonically_increasing_id()))


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    n_words = min(
        MAX_FILTER_WORDS, 1 << (_FILTER_WORDS_PER_SEED * n_seeds).bit_length()
    )
    word_index = shiftright("seed", _WORD_SHIFT).bitwiseAND(n_words - 1).alias("word")
    bits_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_words = (
        seeds.groupBy(word_index).agg(bit_or(expr(bits_sql)).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _probe_bloom_filter(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds whose bits are all set in the filter."""
    probed_words = words[(seeds >> _WORD_SHIFT) & (len(words) - 1)]
    hits = np.flatnonzero(probed_words)
    for shift in _BIT_SHIFTS:
        hits = hits[(probed_words[hits] >> ((seeds[hits] >> shift) & 63)) & 1 == 1]
    return hits


def _extract_seed_flanks(
    words: Words, starts: np.ndarray, mask: str, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed's flanks, their in-bounds bitmask, and the word count its windows cover.

    Out-of-bounds positions get arbitrary bits, which can only delay pruning a hit.
    """
    padding = "0" * (window - len(mask))
    padded_mask = padding + mask + padding
    offsets = [i - len(padding) for i, bit in enumerate(padded_mask) if bit != "1"]
    offsets.sort(key=lambda offset: abs(2 * offset + 1 - len(mask)))
    row_indices = words.owners[starts]
    start_offsets = words.bounds[row_indices] - starts
    stop_offsets = words.bounds[row_indices + 1] - starts
    flanks = np.zeros(len(starts), np.uint64)
    in_bounds = np.zeros(len(starts), np.int64)
    for offset, shift in zip(offsets, _FLANK_SHIFTS):
        flanks |= (
            words.hashes.take(starts + offset, mode="clip")
            >> (64 - _FLANK_BITS)
            << shift
        )
        in_bounds |= ((start_offsets <= offset) & (offset < stop_offsets)).astype(
            np.int64
        ) << shift
    return (
        flanks.view(np.int64),
        in_bounds,
        np.full(len(starts), len(padded_mask), np.int32),
    )


def _compute_seed_batches(
    method: SpacedSeeds,
    masks: Iterable[str],
    seed_filter: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = Words.of(batch["text"]).lowered().without_punctuation()
        lengths = np.diff(words.bounds)
        active_masks = (
            masks if seed_filter else _group_lengths_by_mask(lengths.tolist(), method)
        )
        seed_chunks = [[np.empty(0, np.int64)] * 4 + [np.empty(0, np.int32)]]
        for mask in active_masks:
            starts, seeds = words.windows(
                [i for i, bit in enumerate(mask) if bit == "1"]
            )
            seeds = seeds.view(np.int64)
            if seed_filter:
                selected = _probe_bloom_filter(seed_filter.value, seeds)
            else:
                selected = np.isin(lengths, active_masks[mask])[words.owners[starts]]
            starts, seeds = starts[selected], seeds[selected]
            seed_chunks.append(
                (
                    starts,
                    seeds,
                    *_extract_seed_flanks(words, starts, mask, method.window),
                )
            )
        starts, seeds, *flank_fields = map(np.concatenate, zip(*seed_chunks))
        order = np.argsort(starts)
        row_indices = words.owners[starts[order]]
        positions = (starts[order] - words.bounds[row_indices]).astype(np.int32)
        fields = [seeds[order], positions, *(values[order] for values in flank_fields)]
        names = ["seed", "position", "flanks", "inside", "reach"]
        seed_structs = pa.StructArray.from_arrays(fields, names)
        with_seeds = (
            batch.drop_columns("text")
            .append_column(
                "words",
                group_into_lists(words.hashes.view(np.int64), words.owners, len(batch)),
            )
            .append_column(
                "seeds", group_into_lists(seed_structs, row_indices, len(batch))
            )
        )
        yield with_seeds.take(np.unique(row_indices)) if seed_filter else with_seeds
