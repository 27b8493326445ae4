import hashlib
import re
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers.implementations import BertWordPieceTokenizer

from cellarsync.functions.encoders import HashedEncoder
from cellarsync.functions.vectors import is_usable
from cellarsync.operators.embedding import with_vectors
from cellarsync.queries import embedding, table_sql
from cellarsync.schemas import VECTOR_WIDTH
from cellarsync.sources import models
from tests.encoders import ConstantEncoder, RecordingEncoder
from tests.support import run_duckdb_sql, wine, wines

WORDS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "red", "white", "plum", "##s"]
WORD_STATES = np.random.default_rng(0).standard_normal(
    (len(WORDS), VECTOR_WIDTH), np.float32
)


def encode_word_by_word(text: str) -> np.ndarray:
    sums = np.zeros(VECTOR_WIDTH)
    for token in re.findall("[A-Za-z0-9]+", text):
        digest = hashlib.md5(token.lower().encode()).hexdigest()
        sums[int(digest[:8], 16) % VECTOR_WIDTH] += 1 if int(digest[8], 16) < 8 else -1
    return sums / (np.linalg.norm(sums) or 1)


@settings(database=None, deadline=None)
@given(st.lists(st.text() | st.text("aAb1 ,éİK\n"), min_size=1))
def test_hashed_encoder_matches_reference_implementation(texts):
    expected = [encode_word_by_word(text) for text in texts]
    np.testing.assert_array_equal(HashedEncoder().load()(texts), expected)


@pytest.mark.parametrize(
    "encoder, message",
    [
        (ConstantEncoder(width=768), "returned shape"),
        (ConstantEncoder(value=np.nan), "not finite"),
    ],
)
def test_invalid_vector_fails_job(spark, encoder, message):
    with pytest.raises(Exception, match=message):
        with_vectors(wines(spark, wine(1)), encoder=encoder).collect()


def test_texts_are_deduplicated_and_encoded_in_batches(spark, tmp_path):
    texts = [f"lot {i}" for i in range(600)]
    df = wines(
        spark, *(wine(*item) for item in enumerate([*texts, *texts, None]))
    ).coalesce(1)
    encoder = RecordingEncoder(tmp_path)
    assert len(with_vectors(df, encoder=encoder).filter(is_usable()).collect()) == 1200
    assert sorted(map(len, encoder.calls())) == [88, 256, 256]


def test_only_changed_descriptions_are_encoded(spark, sample_dir, tmp_path):
    encoder = RecordingEncoder(tmp_path)
    embedding.embed_changed(spark, sample_dir, encoder).collect()
    changed_texts = run_duckdb_sql(table_sql.INCREMENTAL_PULL, sample_dir)[
        "description"
    ].drop_null()
    assert set(encoder.texts()) == set(changed_texts.to_pylist())


class FakeInferenceSession:
    """Fake transformer session that returns a context-independent hidden state for each token."""

    shapes = []

    def __init__(self, model, options, providers):
        self.shapes.clear()

    def get_inputs(self):
        return [
            SimpleNamespace(name="input_ids"),
            SimpleNamespace(name="attention_mask"),
        ]

    def run(self, output_names, inputs):
        assert ((inputs["input_ids"] > 0) == inputs["attention_mask"]).all()
        self.shapes.append(inputs["input_ids"].shape)
        return [WORD_STATES[inputs["input_ids"]]]


@pytest.fixture
def model_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(onnxruntime, "InferenceSession", FakeInferenceSession)
    tokenizer = BertWordPieceTokenizer(
        {token: token_id for token_id, token in enumerate(WORDS)}
    )
    tokenizer.enable_truncation(4)
    tokenizer.save(str(tmp_path / models.TOKENIZER_FILE))
    (tmp_path / models.MODEL_FILE).write_bytes(b"weights")
    return tmp_path


def pooled_embedding(*tokens: str) -> np.ndarray:
    total = WORD_STATES[[WORDS.index(token) for token in tokens]].sum(
        axis=0, dtype=np.float64
    )
    return total / np.linalg.norm(total)


def test_sentence_model_pools_long_text_without_truncation(spark, model_dir):
    encode = models.read_sentence_model(spark, str(model_dir), window_tokens=6).load()
    vectors = encode(["Red plums", "", "red " * 9 + "white"])
    special_tokens = "[CLS]", "[SEP]"
    expected = [
        pooled_embedding("red", "plum", "##s", *special_tokens),
        pooled_embedding(*special_tokens),
        pooled_embedding(*["red"] * 9, "white", *special_tokens * 3),
    ]
    np.testing.assert_allclose(vectors, expected, atol=1e-9)
    assert FakeInferenceSession.shapes == [(5, 6)]


def test_sentence_model_runs_in_batches_of_256(spark, model_dir):
    models.read_sentence_model(spark, str(model_dir), window_tokens=3).load()(
        ["red " * 300]
    )
    assert FakeInferenceSession.shapes == [(256, 3), (44, 3)]


def test_model_name_depends_on_file_content(spark, model_dir):
    original_name = models.read_sentence_model(spark, str(model_dir)).name
    (model_dir / models.MODEL_FILE).write_bytes(b"changed")
    assert models.read_sentence_model(spark, str(model_dir)).name != original_name


def test_models_with_same_file_name_are_both_distributed(spark, model_dir):
    first = models.read_sentence_model(spark, str(model_dir))
    (model_dir / models.MODEL_FILE).write_bytes(b"changed")
    second = models.read_sentence_model(spark, str(model_dir))
    contents = [
        Path(SparkFiles.get(model.model_file)).read_bytes() for model in (first, second)
    ]
    assert contents == [b"weights", b"changed"]
