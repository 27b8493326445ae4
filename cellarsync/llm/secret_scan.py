"""Find credentials in texts, and weed out false alarms with a random forest.

A broad pattern proposes candidates. A forest, trained from findings that someone has labelled,
judges each by its length, its changes between kinds of character, how much of it dictionary words
cover, the path of its document and the words beside it. The forest runs as an SQL expression, so
the scan uses built-in functions only, and it shuffles nothing but the candidates.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    left,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    struct,
    substring,
    xxhash64,
)

from cellarsync.llm.forest import fit_forest
from cellarsync.llm.rows import document_id, sample_by_hash, text_or_empty
from cellarsync.session import checkpoint_df

# An unquoted value ends at a blank or a quote, before closing punctuation or a closing tag, and
# where a URL or another assignment begins, so that it does not swallow their values.
_VALUE_END = (
    r"""[,;.)\]}>]{1,4}+(?![^\s"'])|</\w++>|://"""
    r"""|[,;&]\w++=[^\s=]|[=:]\h*+["']?[^\s"']{8}"""
)
_UNQUOTED_CHAR = rf"""(?:(?!{_VALUE_END})[^\s"'])"""

# It may hold an unescaped @ or slash, but a port before a path such as /@name is no password.
_URL_PASSWORD = r"""(?![0-9]++/@)(?:[^\s/"']{1,512}|(?:(?!://)[^\s@"']){1,512}+)(?=@)"""

# What a match holds before its value: the user of a URL, or blanks and an opening quote.
_URL_USER = r"""://[^\s:/"']*+:"""
_VALUE_PREFIX = rf"""\A(?:{_URL_USER}|\h*+["']?)"""

# The password of a URL, a value (quoted or not) that is assigned or follows "Bearer", or a long run
# of the characters that keys are made of. A run of over 512 characters is judged in several parts.
CANDIDATE_PATTERN = (
    f"{_URL_USER}{_URL_PASSWORD}"
    r"""|(?:(?<=[=:])(?!(?<=:)//)|\h(?<=(?i:bearer)\h))\h*+"""
    rf"""(?:["'][^\s"']{{8,512}}+(?=["'])|{_UNQUOTED_CHAR}{{8,512}}+(?!{_UNQUOTED_CHAR})={{0,2}})"""
    r"""|[A-Za-z0-9_+/-]{16,512}+(?:[A-Za-z0-9_+/-]{1,15}+(?![A-Za-z0-9_+/-]))?={0,2}"""
)
_MIN_MATCH_LENGTH = len("://:x")

# Characters of text that a finding keeps from either side of its value.
CONTEXT_CHARS = 40

# The lengths of the dictionary words that are looked for inside a candidate.
SHORTEST_WORD, LONGEST_WORD = 3, 8

# Yes-or-no features: which part of a finding is searched, and for what.
_SECRET_WORDS = "auth|bearer|credential|key|passw|pwd|secret|token"
_HARMLESS_WORDS = (
    "checksum|commit|digest|dummy|etag|example|fake|hash|md5|sample|sha[0-9]*|uuid"
)
_INDICATOR_FEATURES = {
    "is_assigned": ("before", r"""[=:]\s*["']?\z"""),
    "follows_secret_word": ("before", rf"(?i)({_SECRET_WORDS})\w*\W*(\w+\W+)?\z"),
    "follows_url_user": ("before", rf"{_URL_USER}\z"),
    "follows_harmless_word": ("before", rf"(?i)(?<![a-z])({_HARMLESS_WORDS})(?![a-z])"),
    "precedes_harmless_word": ("after", rf"(?i)(?<![a-z])({_HARMLESS_WORDS})(?![a-z])"),
    "in_settings_path": (
        "path",
        r"(?i)\.env|\.ini|\.properties|\.ya?ml|conf|credential|secret",
    ),
    "in_harmless_path": (
        "path",
        r"(?i)(?<![a-z])(doc|example|fixture|lock|mock|test)s?(?![a-z])",
    ),
}

# Features that are the number of matches in the value, divided by its length.
_RATE_FEATURES = {
    "digit_changes": "[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])",
    "case_changes": "[a-z](?=[A-Z])|[A-Z](?=[a-z])",
    "symbol_changes": "[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])",
    "repeats": r"(.)(?=\1)",
    "digits": "[0-9]",
}

FEATURES = (
    "value_length",
    *_RATE_FEATURES,
    "dictionary_coverage",
    *_INDICATOR_FEATURES,
)


@dataclass(frozen=True)
class SecretScanner:
    """A forest as an SQL expression over `FEATURES`, and the dictionary of its training."""

    forest: str
    dictionary: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        max_findings: int = 20_000,
        n_trees: int = 24,
        depth: int = 7,
    ) -> "SecretScanner":
        """Learn from `findings` (value, before, after, path, is_secret): labelled candidates.

        At most `max_findings`, chosen by their hash, are learned from. Those without a label are
        ignored, and a null string is empty. Of `dictionary`, the words of 3 to 8 ASCII letters are
        used. Without findings, every candidate has a probability of 0.5.
        """
        fits = re.compile(f"[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}").fullmatch
        words = tuple(sorted(set(filter(fits, map(str.lower, dictionary)))))
        labelled = findings.filter("is_secret IS NOT NULL").select(
            "value",
            "before",
            "after",
            "path",
            col("is_secret").cast("double").alias("label"),
        )
        sample = sample_by_hash(labelled, max_findings, *labelled.columns)
        examples = checkpoint_df(sample.select("label", _extract_features(words)))
        return cls(fit_forest(examples, FEATURES, n_trees, depth), words)

    def scored(self, findings: DataFrame) -> DataFrame:
        """Each finding with the `probability` that it is a secret, in place of any such column."""
        described = findings.select(
            struct("*").alias("finding"), _extract_features(self.dictionary)
        )
        finding = col("finding").withField("probability", expr(self.forest))
        return described.select(finding.alias("finding")).select("finding.*")

    def scan(
        self, documents: DataFrame, path: Column, least_probability: float = 0.5
    ) -> DataFrame:
        """The likely secrets: doc_id, path, start, length, a masked `preview` and `probability`.

        `find_candidates` says what becomes of null, empty and repeated rows.
        """
        candidates = self.scored(find_candidates(documents, path))
        preview = concat(substring("value", 1, 2), lit("***")).alias("preview")
        secrets = candidates.filter(col("probability") >= least_probability)
        return secrets.select(
            "doc_id", "path", "start", "length", preview, "probability"
        )


def find_candidates(documents: DataFrame, path: Column) -> DataFrame:
    """Every candidate in `documents` (doc_id, text): doc_id, path, start, length, value, and the
    text `before` and `after` it.

    `start` counts code points from 0. Null and empty texts have no candidate, repeated rows count
    once, and null ids and paths are reported as they are. A text of any length is searched whole.
    Other columns are ignored, and an empty table gives no rows.
    """
    matches = regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0).alias("match")
    # One row for each candidate with the gap before it, and one for the rest of the text.
    parts = documents.select(
        document_id(),
        path.alias("path"),
        xxhash64("text").alias("content"),
        posexplode(arrays_zip(split("text", CANDIDATE_PATTERN).alias("gap"), matches)),
    )
    document = ["doc_id", "path", "content"]
    gap = concat_ws("", "col.gap", regexp_extract("col.match", _VALUE_PREFIX, 0)).alias(
        "gap"
    )
    value = regexp_replace("col.match", _VALUE_PREFIX, "").alias("value")
    found = parts.filter("pos > 0 OR col.match IS NOT NULL").select(
        *document, "pos", gap, value
    )
    trimmed = found.selectExpr(
        *document,
        "pos",
        "value",
        "length(value) AS length",
        "length(gap) AS gap_length",
        f"left(gap, {CONTEXT_CHARS}) AS gap_head",
        f"right(gap, {CONTEXT_CHARS}) AS gap_tail",
    )
    in_order = Window.partitionBy(*document).orderBy("pos")
    steps = range(1, CONTEXT_CHARS // _MIN_MATCH_LENGTH + 1)
    earlier = [
        lag(concat("gap_tail", "value"), n).over(in_order) for n in reversed(steps)
    ]
    later = [lead(concat_ws("", "gap_head", "value"), n).over(in_order) for n in steps]
    end = F.sum(col("gap_length") + col("length")).over(in_order)
    placed = trimmed.distinct().select(
        "doc_id",
        "path",
        (end - col("length")).alias("start"),
        "length",
        "value",
        right(concat_ws("", *earlier, "gap_tail"), lit(CONTEXT_CHARS)).alias("before"),
        left(concat_ws("", *later), lit(CONTEXT_CHARS)).alias("after"),
    )
    return placed.filter("value IS NOT NULL")


def find_frequent_words(documents: DataFrame, count: int = 4096) -> list[str]:
    """A dictionary in the corpus's own languages: its `count` most frequent short words."""
    pattern = lit(rf"(?<!\S)[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?!\S)")
    words = documents.select(
        explode(regexp_extract_all("text", pattern, 0)).alias("word")
    )
    top = words.groupBy("word").count().orderBy(desc("count"), "word").limit(count)
    return [row.word for row in top.collect()]


def _extract_features(dictionary: Sequence[str]) -> Column:
    """All `FEATURES` as columns. Coming from a generator, each is computed once, not per tree."""
    value = coalesce("value", lit(""))
    length = greatest(F.length(value), lit(1))
    features = {
        "value_length": F.length(value),
        **{
            name: regexp_count(value, lit(found)) / length
            for name, found in _RATE_FEATURES.items()
        },
        "dictionary_coverage": _count_dictionary_chars(dictionary) / length,
        **{
            name: text_or_empty(part).rlike(found)
            for name, (part, found) in _INDICATOR_FEATURES.items()
        },
    }
    numbers = (features[name].cast("double").alias(name) for name in FEATURES)
    return inline(array(struct(*numbers)))


def _count_dictionary_chars(dictionary: Sequence[str]) -> Column:
    """How many characters of the value lie inside a dictionary word."""
    words = ", ".join(f"'{word}'" for word in dictionary) or "NULL"
    longest_at = f"""array_max(filter(
        sequence({SHORTEST_WORD}, {LONGEST_WORD}),
        n -> at + n - 1 <= length(value) AND lower(substring(value, at, n)) IN ({words})))"""
    spans = f"transform(sequence(1, length(value)), at -> sequence(at, at + {longest_at} - 1))"
    return expr(
        f"coalesce(array_size(array_distinct(flatten(array_compact({spans})))), 0)"
    )
