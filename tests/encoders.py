"""Encoder test doubles that record a job's input texts or inject bad embeddings."""

import json
import sys
import uuid
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark import cloudpickle

from cellarsync.functions.encoders import DEFAULT_ENCODER, Encoder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RecordingEncoder(Encoder):
    """Wrapper around the default encoder that records each call's input texts in `folder`."""

    folder: Path
    name: str = DEFAULT_ENCODER.name
    batch_size: int = 256

    def load(self):
        encode = DEFAULT_ENCODER.load()

        def record_and_encode(texts):
            (self.folder / f"{uuid.uuid4().hex}.call").write_text(json.dumps(texts))
            return encode(texts)

        return record_and_encode

    def calls(self) -> list[list[str]]:
        return [json.loads(path.read_text()) for path in self.folder.glob("*.call")]

    def texts(self) -> list[str]:
        return sorted(text for call in self.calls() for text in call)


@dataclass(frozen=True)
class ConstantEncoder(Encoder):
    width: int = 384
    value: float = 1.0
    name: str = "constant"
    batch_size: int = 256

    def load(self):
        return lambda texts: np.full((len(texts), self.width), self.value)
