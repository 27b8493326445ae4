"""All credentials in these tests are fake, either handwritten or generated by a seeded RNG."""

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr, lit

from cellarsync.llm.forest import fit_forest
from cellarsync.llm.secret_scan import (
    CONTEXT_CHARS,
    SecretScanner,
    find_candidates,
    find_frequent_words,
)
from cellarsync.session import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    to_multiset,
    make_document,
    documents,
    documents_from_texts,
    with_conflicting_columns,
)

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
DICTIONARY = ["your", "value", "goes", "here", "table", "river", "stone"]


def finding(seed: int) -> tuple:
    """Build a labelled finding: a secret, or a false positive that differs in one feature group."""
    rng = random.Random(seed)
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    placeholder = "".join(rng.choices(DICTIONARY, k=6))
    return [
        (key, 'api_key = "', '" ', "app/main.py", True),
        (key, "password: ", "\n", "config/prod.yaml", True),
        (placeholder, 'api_key = "', '" ', "app/main.py", False),
        (key, "commit ", " ", "app/main.py", False),
        (key, 'api_key = "', '" ', "tests/fixtures.py", False),
    ][seed % 5]


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    rows = [
        *map(finding, range(400)),
        (None, None, None, None, False),
        ("x", "", "", "", None),
    ]
    findings_df = create_small_df(spark, rows, FINDING_SCHEMA).withColumn(
        "label", lit("clash")
    )
    return SecretScanner.fit(findings_df, [*DICTIONARY, "it's"], n_trees=12)


def test_classifies_held_out_findings_without_python_udfs(spark, scanner):
    cases = {seed: finding(seed) for seed in range(1000, 1100)}
    rows = [
        make_document(seed, f"Some text. {before}{value}{after}More text.", source=path)
        for seed, (value, before, after, path, _) in cases.items()
    ]
    secrets_df = scanner.scan(documents(spark, rows), col("source"))
    assert_no_python_udfs(secrets_df)
    expected = [
        (seed, 11 + len(before), len(value), value[:2] + "***")
        for seed, (value, before, _, _, is_secret) in cases.items()
        if is_secret
    ]
    assert to_multiset(
        secrets_df.select("doc_id", "start", "length", "preview")
    ) == to_multiset(expected)


def test_compiled_sql_matches_random_forest_probabilities(spark):
    train_df = spark.range(0, 300, 1, 1).selectExpr(
        "double(id % 17) AS a",
        "sin(id) AS b",
        "double(id % 17 > 8 AND sin(id * id) < .7) AS label",
    )
    features_df = train_df.withColumn("features", array_to_vector(array("a", "b")))
    model = RandomForestClassifier(numTrees=5, maxDepth=4, seed=0).fit(features_df)
    forest_expr = expr(fit_forest(train_df, ["a", "b"], n_trees=5, depth=4))
    for probabilities, sql_probability in (
        model.transform(features_df).select("probability", forest_expr).collect()
    ):
        assert sql_probability == pytest.approx(probabilities[1])


@pytest.mark.parametrize(
    "feature, value, expected",
    [
        ("dictionary_coverage", "YourValue_q1", 9 / 12),
        ("dictionary_coverage", "goestone", 1),
        ("dictionary_coverage", "", 0),
        ("digit_changes", "a1b22", 3 / 5),
        ("case_changes", "aBc1D", 2 / 5),
    ],
)
def test_computes_expected_feature_values(spark, feature, value, expected):
    findings_df = create_small_df(
        spark, [(value, None, None, None, None)], FINDING_SCHEMA
    )
    scored_df = SecretScanner(feature, tuple(DICTIONARY)).scored(findings_df)
    assert scored_df.first().probability == pytest.approx(expected)


def test_candidates_include_offsets_and_context(spark):
    key = finding(0)[0]
    texts = [
        key,
        f"🍷 é\nservice_secret_access_key={key}== pin: 'p@ss w' pw: 'p@ssw0rd!' {key}",
    ]
    candidates_df = find_candidates(
        documents_from_texts(spark, texts), col("source")
    ).orderBy("doc_id", "start")
    rows = candidates_df.collect()
    expected_values = [key, "service_secret_access_key=", f"{key}==", "p@ssw0rd!", key]
    assert [row.value for row in rows] == expected_values
    for row in rows:
        text = texts[row.doc_id]
        stop = row.start + row["length"]
        assert text[row.start : stop] == row.value
        assert (row.before, row.after) == (
            text[: row.start][-CONTEXT_CHARS:],
            text[stop:][:CONTEXT_CHARS],
        )


def test_unquoted_aligned_and_url_passwords_are_candidates(spark):
    # These passwords are fake test values.
    key = finding(0)[0]
    cases = {
        "password=k3Xq9zPw\n": ["k3Xq9zPw"],
        "pwd: k3Xq9!zPw#7&r, then": ["k3Xq9!zPw#7&r"],
        f"pwd: k3!{key}": [f"k3!{key}"],
        'password   = \t  "k3Xq9zPw"': ["k3Xq9zPw"],
        f"password ={' ' * 100}k3Xq9zPw": ["k3Xq9zPw"],
        "url=mysql://app:k3X@db.example.com/shop": ["k3X"],
        "redis://:k@3@localhost ftp://me:k/3@localhost": ["k@3", "k/3"],
        f"?a=b&token={key}&c=d;pwd=k3Xq9zPw;": [key, "k3Xq9zPw"],
        "env: PWD='k3Xq9zPw'": ["k3Xq9zPw"],
        "s://:a@" * 12: ["a"] * 12,
        f"key={'k3' * 260}": ["k3" * 260],
        "pin=k3Xq9zP https://example.com:80/@me": [],
    }
    rows = (
        find_candidates(documents_from_texts(spark, cases), col("source"))
        .orderBy("start")
        .collect()
    )
    texts = list(cases)
    assert {
        t: [row.value for row in rows if texts[row.doc_id] == t] for t in texts
    } == cases
    for row in rows:
        text = texts[row.doc_id]
        stop = row.start + row["length"]
        assert text[row.start : stop] == row.value
        assert (row.before, row.after) == (
            text[: row.start][-CONTEXT_CHARS:],
            text[stop:][:CONTEXT_CHARS],
        )


def test_scan_handles_edge_case_rows(spark, scanner):
    leak = f' token = "{finding(0)[0]}"'
    cases = [
        (20, LONG_TEXT, "web"),
        (21, "a", "web"),
        (21, "bc", "web"),
        (None, "", None),
    ]
    rows = (
        EDGE_CASE_ROWS
        + [make_document(n, text + leak, source=path) for n, text, path in cases] * 2
    )
    secrets_df = scanner.scan(
        with_conflicting_columns(documents(spark, rows)), col("source")
    )
    expected = [
        (n, path, len(text) + re.search('"', leak).end()) for n, text, path in cases
    ]
    assert to_multiset(secrets_df.select("doc_id", "path", "start")) == to_multiset(
        expected
    )


def test_finds_most_frequent_words(spark):
    corpus = documents_from_texts(spark, ["oak fig fig a a a", "fig plum oak", None])
    assert find_frequent_words(corpus, 2) == ["fig", "oak"]


def test_handles_empty_inputs(spark, scanner):
    assert scanner.scan(documents(spark, []), col("source")).collect() == []
    untrained = SecretScanner.fit(create_small_df(spark, [], FINDING_SCHEMA), [])
    assert (
        untrained.scored(create_small_df(spark, [finding(0)], FINDING_SCHEMA))
        .first()
        .probability
        == 0.5
    )
