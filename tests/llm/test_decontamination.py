import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from cellarsync.llm import decontamination, queries, queries_sql
from cellarsync.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from cellarsync.session import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    documents_from_texts,
    edge_case_documents,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_table, get_physical_plan

BENCHMARK_WORDS = [f"q{i}" for i in range(40)]


def benchmark(spark, *items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id bigint, text string")
    )


def replace_words(words: list[str], positions) -> str:
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    actual = queries.benchmark_contamination(spark, sample_dir).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_same_table(
        actual, run_corpus_sql(queries_sql.BENCHMARK_CONTAMINATION, sample_dir)
    )


@pytest.mark.parametrize("limit", [1, 1 << 20])
def test_window_allows_at_most_two_mismatches(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", limit)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", limit)
    cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    corpus_df = documents_from_texts(
        spark, [replace_words(BENCHMARK_WORDS[9:22], positions) for positions in cases]
    )
    overlaps_df = find_overlaps(
        corpus_df, benchmark(spark, (1, " ".join(BENCHMARK_WORDS)))
    )
    assert to_multiset(overlaps_df) == to_multiset(
        (n, 1, 0, 13, 2) for n, positions in enumerate(cases) if len(positions) == 2
    )


def test_locates_overlaps_ignoring_case_and_punctuation(spark):
    short_item = "a b c d e f g h"
    tiny_item = "i j k l m n"
    texts = [
        "three words -- first: " + ",\n".join(BENCHMARK_WORDS).upper(),
        replace_words(BENCHMARK_WORDS, range(2, 40, 5)),
        f"so {short_item} on",
        " ".join(BENCHMARK_WORDS[:12]),
        " ".join(reversed(BENCHMARK_WORDS)),
        f"{short_item[:-1]} z {tiny_item}",
    ]
    benchmark_df = benchmark(
        spark, (1, " ".join(BENCHMARK_WORDS)), (2, short_item), (3, tiny_item)
    )
    expected = [(0, 1, 3, 40, 0), (1, 1, 3, 34, 6), (2, 2, 1, 8, 0)]
    expected += [(5, 2, 0, 8, 1), (5, 3, 8, 6, 0)]
    assert to_multiset(
        find_overlaps(documents_from_texts(spark, texts), benchmark_df)
    ) == to_multiset(expected)


def test_mismatch_tolerance_scales_with_short_item_length(spark, tmp_path):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 13)}
    cases = [
        (n, positions)
        for n in items
        for k in range(3)
        for positions in combinations(range(n), k)
    ]
    texts = [f"so {replace_words(items[n], positions)} on" for n, positions in cases]
    corpus_df = documents_from_texts(
        spark, texts + [" ".join(words[1:]) for words in items.values()]
    )
    benchmark_df = benchmark(
        spark, *((n, " ".join(words)) for n, words in items.items())
    )
    expected = [
        (doc_id, n, 1, n, len(positions))
        for doc_id, (n, positions) in enumerate(cases)
        if len(positions) <= (n >= 7)
    ]
    assert to_multiset(find_overlaps(corpus_df, benchmark_df)) == to_multiset(expected)
    for name, df in (
        ("documents", corpus_df),
        ("benchmark", benchmark_df),
        ("conversations", benchmark_df),
    ):
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    brute_force_result = run_corpus_sql(queries_sql.BENCHMARK_CONTAMINATION, tmp_path)
    assert_same_table(
        flag_contaminated(corpus_df, benchmark_df).toArrow(), brute_force_result
    )


def test_warns_with_count_of_items_too_short_to_search(spark):
    benchmark_df = benchmark(spark, (1, "yes"), (2, "?!"), (3, None), (4, "red wine"))
    method = decontamination.SpacedSeeds(min_words=2)
    with pytest.warns(UserWarning, match="too short to search: 3"):
        overlaps_df = find_overlaps(
            documents_from_texts(spark, ["yes red wine"]), benchmark_df, method
        )
    assert to_multiset(overlaps_df) == to_multiset([(0, 4, 1, 2, 0)])


def test_shared_prefix_does_not_cause_candidate_explosion(spark, monkeypatch):
    candidate_counts = []
    original_verify = decontamination._verified

    def count_and_verify(candidates_df, method):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, method)

    monkeypatch.setattr(decontamination, "_verified", count_and_verify)
    prefix = " ".join(BENCHMARK_WORDS[:8])
    items = [(n, f"{prefix} {generate_text(n, 20)}") for n in range(200)]
    texts = [
        f"{generate_text(1000 + n, 20)} {prefix} {generate_text(2000 + n, 20)}"
        for n in range(200)
    ]
    overlaps_df = find_overlaps(
        documents_from_texts(spark, [*texts, items[7][1]]), benchmark(spark, *items)
    )
    assert to_multiset(overlaps_df) == to_multiset([(200, 7, 0, 28, 0)])
    assert candidate_counts[0] < len(items) * len(texts) / 20


def test_benchmark_dump_is_not_copied_per_matching_item(spark):
    items = [(n, generate_text(n, 20)) for n in range(300)]
    dump_df = documents_from_texts(spark, [" ".join(text for _, text in items)])
    overlaps_df = find_overlaps(dump_df, benchmark(spark, *items))
    assert to_multiset(overlaps_df) == to_multiset(
        (0, n, 20 * n, 20, 0) for n, _ in items
    )
    assert not re.search(r"lambdafunction.*\bwords#", get_physical_plan(overlaps_df))


def test_evaluates_edge_case_rows_independently(spark):
    leaked_texts = [LONG_TEXT, generate_text(6), generate_text(8), generate_text(9)]
    items = [
        (1, LONG_TEXT[-200:]),
        (2, generate_text(6)),
        (2, generate_text(6)),
        (2, generate_text(8)),
        (None, generate_text(9)),
    ]
    corpus_df = edge_case_documents(spark)
    benchmark_df = benchmark(spark, *items, (3, None), (4, ""))
    flags_df = flag_contaminated(corpus_df, benchmark_df).select(
        "doc_id", "contaminated", "n_items"
    )
    assert to_multiset(flags_df) == to_multiset(
        (n, text in leaked_texts, text in leaked_texts)
        for n, text, *_ in EDGE_CASE_ROWS
    )
    clean_rows = [row for row in corpus_df.collect() if row.text not in leaked_texts]
    assert to_multiset(drop_contaminated(corpus_df, benchmark_df)) == to_multiset(
        clean_rows
    )


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents_from_texts(spark, [generate_text(1)]), benchmark(spark)
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, (1, generate_text(1)))
        ).collect()
        == []
    )
