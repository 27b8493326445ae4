import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cellarsync.llm import jaccard_join as module
from cellarsync.llm import queries, queries_sql
from cellarsync.llm.cliques import similarity_lower_bounds
from cellarsync.llm.components import connected_components, merge_labels
from cellarsync.llm.jaccard_join import drop_near_duplicates, jaccard_join
from cellarsync.llm.minhash import BayesianMinHash
from cellarsync.session import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    make_document,
    documents,
    documents_from_texts,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_table


def shingles(text: str) -> set:
    words = split_on_whitespace(text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def edited(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = run_corpus_sql(queries_sql.NEAR_DUPLICATE_CLASSES, sample_dir)
    assert_same_table(
        queries.near_duplicate_classes(spark, sample_dir).toArrow(), expected
    )


def test_finds_all_edges_in_groups_exceeding_block_size(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 16)
    rng = random.Random(0)
    texts = [edited(generate_text(0, 150), rng.randrange(5), rng) for _ in range(120)]
    texts += [
        generate_text(1, 40) + " " + generate_text(100 + n, rng.randrange(1, 15))
        for n in range(60)
    ]
    for _ in range(25):
        texts.append(edited(texts[-1], 1, rng))
    rng.shuffle(texts)

    shingle_sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = reference_connected_components(range(len(texts)), edges)
    degrees = np.bincount(np.ravel(edges))
    expected = [
        (n, components[n], degrees[n] if n < len(degrees) else 0, 1) for n in components
    ]
    assert to_multiset(jaccard_join(documents_from_texts(spark, texts))) == to_multiset(
        expected
    )


def test_links_near_duplicate_clique_without_pairwise_comparison(spark, monkeypatch):
    def count_and_verify(candidates_df, method):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, method)

    candidate_counts = []
    original_verify = module._verified
    monkeypatch.setattr(module, "_verified", count_and_verify)
    texts = [f"{generate_text(0, 300)} visitor {n % 3000}" for n in range(3500)]
    assert to_multiset(jaccard_join(documents_from_texts(spark, texts))) == to_multiset(
        (n, 0, 3499, 1) for n in range(3500)
    )
    assert candidate_counts == [0]


def test_similarity_lower_bounds_hold_for_any_centre():
    rng = np.random.default_rng(0)
    sets = [
        np.flatnonzero(rng.random(60) < np.repeat([0.95, 0.1], 30)) for _ in range(60)
    ]
    for centre in (np.arange(30), sets[0], np.arange(0)):
        lower_bounds = similarity_lower_bounds(sets, centre)
        for a, b in combinations(range(len(sets)), 2):
            similarity = len(np.intersect1d(sets[a], sets[b])) / len(
                np.union1d(sets[a], sets[b])
            )
            assert similarity >= min(lower_bounds[a], lower_bounds[b])


def test_deduplicates_edge_case_rows(spark):
    words = [f"w{n}" for n in range(15)]
    extra_rows = [
        make_document(10, LONG_TEXT.upper() + " and more"),
        *(
            make_document(n, " ".join(words[:size]))
            for n, size in ((11, 12), (12, 14), (13, 10))
        ),
    ]
    corpus_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    actual = {row.doc_id: row[1:] for row in jaccard_join(corpus_df).collect()}
    assert actual == {
        **dict.fromkeys((1, 2, 3), (1, 2, 1)),
        **dict.fromkeys((4, 10), (4, 1, 1)),
        # Exactly at the similarity threshold: 8 of 10 shingles are shared.
        **dict.fromkeys((11, 12), (11, 1, 1)),
        **{n: (n, 0, 2) for n in (6, 7)},
        **{n: (n, 0, 1) for n in (5, 8, -9, 13)},
    }
    deduplicated_rows = to_multiset(drop_near_duplicates(corpus_df))
    assert deduplicated_rows <= to_multiset(corpus_df)
    expected_ids = (-9, 1, 4, 5, 6, 7, 8, 11, 13, None, None)
    assert to_multiset(row[:1] for row in deduplicated_rows.elements()) == to_multiset(
        zip(expected_ids)
    )


def test_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_prunes_pairs_exactly_when_posterior_is_below_tolerance():
    method = BayesianMinHash(tolerance=1e-3)
    similarity = np.linspace(0, 1, 200_001)
    for start, min_matches in method.matches_needed.items():
        for matches in (min_matches - 1, min_matches):
            density = similarity**matches * (1 - similarity) ** (
                start + method.step - matches
            )
            posterior = density[similarity >= method.threshold].sum() / density.sum()
            assert (posterior >= method.tolerance) == (matches == min_matches)


def test_signatures_estimate_jaccard_and_prune_only_dissimilar_pairs():
    method, n_pairs = BayesianMinHash(), 300
    left = np.arange(n_pairs)
    for prefix_length, similarity, expected_pairs in ((84, 0.8, n_pairs), (44, 0.4, 0)):
        texts = [[f"w{n}-{i}" for i in range(104)] for n in range(n_pairs)]
        texts += [words[:prefix_length] for words in texts]
        signatures = method.signatures(
            method.shingle_sets(pa.array(map(" ".join, texts)))
        )
        match_rates = (signatures[:n_pairs] == signatures[n_pairs:]).mean(axis=1)
        expected_std = math.sqrt(similarity * (1 - similarity) / signatures.shape[1])
        assert match_rates.mean() == pytest.approx(similarity, abs=0.01)
        assert match_rates.std() == pytest.approx(expected_std, rel=0.15)
        assert (
            len(method.surviving(signatures, left, left + n_pairs)[0]) == expected_pairs
        )


def test_finds_connected_components_in_long_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[150], leaf) for leaf in nodes[100:190]),
    ]
    expected = reference_connected_components(range(200), edges)
    components_df = connected_components(
        create_small_df(spark, edges * 2, "a bigint, b bigint")
    )
    assert to_multiset(components_df) == to_multiset(
        item for item in expected.items() if item[0] != item[1]
    )
    assert merge_labels(np.arange(200), *np.array(edges).T).tolist() == list(
        expected.values()
    )
