"""Remove boilerplate lines repeated across a site's pages, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from cellarsync.llm.rows import content_key
from cellarsync.operators.bitmaps import split_by_keys
from cellarsync.session import checkpoint_df

# Boilerplate such as a licence notice may appear on well under 1% of a site's pages.
BOILERPLATE_RATIO = 0.002
MIN_PAGES = 5

# A page is a near-duplicate of one containing this fraction of its distinct words. Looser than the
# Jaccard join, because two edited copies differ more from each other than from the original.
NEAR_DUPLICATE_THRESHOLD = 0.75

# Pages are compared within length buckets whose bounds grow geometrically by this ratio.
_SIZE_BUCKET_RATIO = 1.25

# Non-rendered HTML, and block-level tags that start a new line.
_INVISIBLE_HTML_PATTERN = r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)"
_BLOCK_TAG_PATTERN = (
    r"(?i)</?(article|br|div|footer|h[1-6]|header|li|nav|p|section|title|tr)\b[^<>]*>"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return nullif(lower(host), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract visible text, one line per block element. HTML entities are not decoded."""
    with_breaks = regexp_replace(
        regexp_replace(html, _INVISIBLE_HTML_PATTERN, ""), _BLOCK_TAG_PATTERN, "\n"
    )
    visible_text = regexp_replace(
        regexp_replace(with_breaks, "<[^<>]*>", ""), "\n+", "\n"
    )
    return btrim(visible_text, lit("\n"))


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column,
    id_column: str = "doc_id",
    max_ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove per-`host` boilerplate lines from `text` and add an `n_lines_dropped` column.

    A line is boilerplate if it appears on strictly more than `max_ratio` of the host's pages and
    on at least `min_pages`, which protects hosts with few pages. Lines are trimmed and compared by
    64-bit hash. Blank lines and line order are preserved.

    Duplicating a page does not make its lines boilerplate: identical texts within a host count
    once, and a line must still be frequent after excluding near-duplicates. Duplicate pages are
    cleaned like any other page.

    All rows are returned, including duplicates and rows with a null id or text; null text stays
    null. Rows with a null host keep all their lines. Other columns pass through, except that an
    existing `n_lines_dropped` is overwritten. Texts are never truncated, and empty input returns
    no rows.

    Counts and comparisons use only hashes, and only texts with lines to remove are shuffled.
    """
    rows = pages.select(
        content_key(col(id_column), host, col("text")).alias("page"),
        when(host.isNotNull(), xxhash64(host)).alias("host"),
        col("text"),
        struct("*").alias("row"),
    )
    rows_with_host = rows.filter("host IS NOT NULL")
    size_bucket = floor(log(_SIZE_BUCKET_RATIO, length("text"))).alias("size")
    digest = unhex(md5("text")).alias("digest")
    hashed_pages = checkpoint_df(
        rows_with_host.select("page", "host", size_bucket, digest, _line_hashes())
    )
    boilerplate = checkpoint_df(
        _find_boilerplate(rows_with_host, hashed_pages, max_ratio, min_pages)
    )
    lines = hashed_pages.select("page", posexplode("lines").alias("position", "line"))
    candidate_lines, _ = split_by_keys(lines, col("line"), boilerplate)
    drop_positions = checkpoint_df(
        candidate_lines.join(boilerplate, "line", "left_semi")
        .groupBy("page")
        .agg(collect_set("position").alias("dropped"))
    )
    candidate_rows, clean_rows = split_by_keys(
        rows.select("page", "row"), col("page"), drop_positions.select("page")
    )
    marked_rows = candidate_rows.join(drop_positions, "page", "left").unionByName(
        clean_rows, allowMissingColumns=True
    )
    return _remove_marked_lines(marked_rows)


def _line_hashes() -> Column:
    """Hash each trimmed line together with its host. Blank lines map to null."""
    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    hashes = transform(
        trimmed_lines, lambda line: when(line != "", xxhash64("host", line))
    )
    return hashes.alias("lines")


def _find_boilerplate(
    rows: DataFrame, hashed_pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    pages = checkpoint_df(hashed_pages.dropDuplicates(["host", "digest"]))
    lines = pages.withColumn("line", explode(array_distinct("lines"))).drop("lines")
    common_lines = checkpoint_df(_find_common_lines(pages, lines, max_ratio, min_pages))
    candidates, _ = split_by_keys(lines, col("line"), common_lines)
    n_common = count("*").over(Window.partitionBy("page"))
    occurrences = checkpoint_df(
        candidates.join(common_lines, "line", "left_semi").withColumn(
            "n_common", n_common
        )
    )
    near_duplicates = checkpoint_df(_find_near_duplicates(rows, occurrences))
    deduped_pages, deduped_lines = (
        df.join(near_duplicates, "page", "left_anti") for df in (pages, occurrences)
    )
    return _find_common_lines(deduped_pages, deduped_lines, max_ratio, min_pages)


def _find_common_lines(
    pages: DataFrame, lines: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    # Checkpoint to force a fresh shuffle in the join, so Spark can split a skewed host's partition.
    page_counts = checkpoint_df(
        pages.groupBy("host").agg(count("*").alias("host_pages"))
    )
    return (
        lines.filter("line IS NOT NULL")
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
        .join(page_counts, "host")
        .filter(col("pages") / col("host_pages") > max_ratio)
        .select("line")
    )


def _find_near_duplicates(rows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Find pages that are near-duplicates of the representative page for one of their common lines.

    For each line and size bucket, the representative (`model`) is the page with the most common
    lines, i.e. the least edited of a group of duplicates. This takes one comparison per page in a
    group rather than one per pair.
    """
    representative = max_by("page", struct("n_common", "digest")).alias("model")
    representatives = checkpoint_df(
        occurrences.groupBy("line", "size").agg(representative)
    )
    candidate_pairs = occurrences.join(representatives, ["line", "size"]).select(
        "page", "model"
    )
    pairs = checkpoint_df(candidate_pairs.filter("page <> model").distinct())

    def get_word_hashes(key_column: str) -> DataFrame:
        candidate_rows, _ = split_by_keys(rows, col("page"), pairs.select(key_column))
        words = array_remove(split("text", r"\s+"), "")
        hashes = array_distinct(transform(words, lambda word: F.hash(word)))
        # Spark estimates an array's size as one element, so hint a merge join to avoid a broadcast.
        return candidate_rows.select(
            col("page").alias(key_column), hashes.alias(f"{key_column}_words")
        ).hint("merge")

    n_shared_words = size(array_intersect("page_words", "model_words"))
    containment = try_divide(n_shared_words, size("page_words"))
    pairs_with_words = pairs.join(get_word_hashes("page"), "page").join(
        get_word_hashes("model"), "model"
    )
    best_matches = pairs_with_words.groupBy("page").agg(
        F.max(containment).alias("share")
    )
    return best_matches.filter(col("share") >= NEAR_DUPLICATE_THRESHOLD).select("page")


def _remove_marked_lines(marked_rows: DataFrame) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(
            transform(keep_positions, lambda position: get(lines, position)), "\n"
        )

    # Bind the lines to a lambda argument so Spark does not re-split the text for every line.
    cleaned_text = transform(array(split("row.text", "\n")), join_remaining_lines)[0]
    has_dropped_lines = col("dropped").isNotNull()
    row = (
        col("row")
        .withField(
            "text", when(has_dropped_lines, cleaned_text).otherwise(col("row.text"))
        )
        .withField("n_lines_dropped", coalesce(array_size("dropped"), lit(0)))
    )
    return marked_rows.select(row.alias("row")).select("row.*")
