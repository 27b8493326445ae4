"""Load model files from shared storage."""

import hashlib

from pyspark.sql import SparkSession

from cellarsync.functions.sentence_model import SentenceEncoder
from cellarsync.session import get_checkpoint_dir
from cellarsync.sources.files import Folder

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"


def read_sentence_model(
    spark: SparkSession, path: str, window_tokens: int = 256
) -> SentenceEncoder:
    """Load an encoder from `model.onnx` and `tokenizer.json` in a directory Spark can read.

    The encoder name includes a hash of the full contents of both files. Spark distributes one copy
    of the model to each executor.
    """
    model_dir = Folder(spark, path)
    model_hash = model_dir.sha256(MODEL_FILE)
    tokenizer_bytes = model_dir.read_bytes(TOKENIZER_FILE)
    # Spark identifies added files by name only, so name the model by its hash to avoid collisions.
    staging_dir = Folder(spark, f"{get_checkpoint_dir(spark)}/models")
    file_name = f"{model_hash}.onnx"
    if not staging_dir.exists(file_name):
        model_dir.copy(MODEL_FILE, staging_dir, file_name)
    spark.sparkContext.addFile(staging_dir.path_of(file_name))
    encoder_hash = hashlib.sha256(
        f"{model_hash} {window_tokens} ".encode() + tokenizer_bytes
    ).hexdigest()
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_bytes)
    return SentenceEncoder(
        f"sentence-{encoder_hash[:16]}", file_name, tokenizer_broadcast, window_tokens
    )
