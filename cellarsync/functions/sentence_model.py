"""An encoder backed by a pretrained sentence embedding model exported to ONNX."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast, SparkFiles

from cellarsync.functions.encoders import EncodeFn, Encoder
from cellarsync.functions.matrices import normalize_rows


@dataclass(frozen=True)
class SentenceEncoder(Encoder):
    """Encode text by mean-pooling a transformer's hidden states and L2-normalizing the result.

    A text longer than the model's context window is encoded window by window and pooled over all
    of its tokens, so nothing is truncated.
    """

    name: str
    model_file: str
    tokenizer: Broadcast
    window_tokens: int = 256
    batch_size: int = 256
    is_costly = True

    def load(self) -> EncodeFn:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            SparkFiles.get(self.model_file), options, providers=["CPUExecutionProvider"]
        )
        tokenizer = Tokenizer.from_buffer(self.tokenizer.value)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return partial(self._encode, session, tokenizer)

    def _encode(self, session, tokenizer, texts: list[str]) -> np.ndarray:
        max_text_tokens = self.window_tokens - tokenizer.num_special_tokens_to_add(
            False
        )
        windows = []
        for row, text in enumerate(texts):
            tokens = tokenizer.encode(text, add_special_tokens=False)
            tokens.truncate(max_text_tokens)
            first_window = tokenizer.post_process(tokens)
            windows += [
                (row, window.ids)
                for window in (first_window, *first_window.overflowing)
            ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        rows, ids = zip(*windows)
        offsets = range(0, len(ids), self.batch_size)
        sums = np.vstack(
            [_sum_hidden_states(session, ids[i : i + self.batch_size]) for i in offsets]
        )
        pooled = np.zeros((len(texts), sums.shape[1]))
        np.add.at(pooled, np.array(rows), sums)
        return normalize_rows(pooled)


def _sum_hidden_states(session, windows: tuple[list[int], ...]) -> np.ndarray:
    """Run the model on padded windows and sum each window's hidden states, excluding padding."""
    lengths = np.array([len(window) for window in windows])
    mask = np.arange(max(1, lengths.max())) < lengths[:, None]
    ids = np.zeros(mask.shape, dtype=np.int64)
    ids[mask] = [token for window in windows for token in window]
    inputs = {
        "input_ids": ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(ids),
    }
    states = session.run(
        None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
    )[0]
    return states.sum(axis=1, where=mask[:, :, None], dtype=np.float64)
