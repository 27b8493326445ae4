"""Small test corpora and reference implementations for the corpus jobs."""

import random
import re
from collections import Counter
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cellarsync.llm.queries import VOCABULARY
from cellarsync.llm.tokenizing import resolve_tokenizer_path
from cellarsync.session import create_small_df
from tests.support import get_physical_plan

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the jobs use internally.
CONFLICTING_COLUMNS = (
    "row word bits key unwanted text_hash counts x host page lines dropped draw range value pos "
    "col label categories block number tree node position"
).split()

_SYLLABLES = "ta ren os mi el dor an ul ke shi vo lan".split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` random words replaced by synthetic ones."""
    parts = re.split(r"(\s+)", text)
    for i in random.Random(seed).sample(range(0, len(parts), 2), n_edits):
        parts[i] = f"edit{seed}x{i}"
    return "".join(parts)


def make_document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_small_df(spark, rows, DOCUMENT_SCHEMA)


def documents_from_texts(spark: SparkSession, texts) -> DataFrame:
    return documents(spark, [make_document(*item) for item in enumerate(texts)])


LONG_TEXT = generate_text(-1, 60_000)

# Covers nulls in every column, blank and very long texts, a duplicate row and an id with two texts.
EDGE_CASE_ROWS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\n"),
    make_document(4, LONG_TEXT),
    make_document(5, generate_text(5), None, None),
    make_document(6, generate_text(6)),
    make_document(6, generate_text(6)),
    make_document(7, generate_text(7)),
    make_document(7, generate_text(8)),
    make_document(None, generate_text(9)),
    make_document(8, "x" * 5000),
    make_document(-9, "Ǆ İß ΟΔΟΣ é 🍷 ~ <|endoftext|> a\0b it's"),
    (None, None, None, None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(
    text: str | None, eos_token_id: int, name: str = VOCABULARY
) -> bytes:
    token_ids = _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, eos_token_id], "<u4").tobytes()


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow|UDF", get_physical_plan(df))
