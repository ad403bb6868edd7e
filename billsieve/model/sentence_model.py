"""A ``TextModel`` backed by a pretrained sentence model, such as MiniLM exported to ONNX.

The executors need the packages ``onnxruntime`` and ``tokenizers``. No weights ship with this library.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from billsieve.model.text_vectors import TextModel
from billsieve.sources import files

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WINDOWS_PER_CALL = 32


class SentenceEncoder:
    """Mean-pools a model's token embeddings. Texts longer than ``window`` tokens are split into several windows."""

    def __init__(self, session, tokenizer, window: int):
        self._session = session
        self._tokenizer = tokenizer
        tokenizer.no_padding()
        tokenizer.enable_truncation(window)

    def __call__(self, texts: list[str]) -> list[list[float]]:
        encodings = self._tokenizer.encode_batch(texts)
        windows = [
            (index, window)
            for index, encoding in enumerate(encodings)
            for window in (encoding, *encoding.overflowing)
        ]
        sums = [0.0] * len(texts)
        token_counts = [0] * len(texts)
        for start in range(0, len(windows), _WINDOWS_PER_CALL):
            text_indices, batch = zip(*windows[start : start + _WINDOWS_PER_CALL])
            for index, window, vector in zip(
                text_indices, batch, self._token_sums(batch)
            ):
                sums[index] += vector
                token_counts[index] += len(window)
        return [
            (total / max(count, 1)).tolist() for total, count in zip(sums, token_counts)
        ]

    def _token_sums(self, windows: tuple) -> np.ndarray:
        ids = np.zeros((len(windows), max(1, *map(len, windows))), np.int64)
        mask = np.zeros_like(ids)
        for row, window in enumerate(windows):
            ids[row, : len(window)], mask[row, : len(window)] = window.ids, 1
        available_inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._session.get_inputs()
        }
        token_embeddings = self._session.run(None, inputs)[0]
        return (token_embeddings * mask[:, :, None]).sum(axis=1)


def load_sentence_model(
    spark: SparkSession, model_dir: str, window: int = 256
) -> TextModel:
    """Load ``model.onnx`` and ``tokenizer.json`` from ``model_dir``. The model name includes a digest of both.

    The files are limited to 1 GiB each and are broadcast to the executors.
    """
    contents = [
        files.read_bytes(spark, f"{model_dir}/{name}")
        for name in ("model.onnx", "tokenizer.json")
    ]
    broadcast_files = spark.sparkContext.broadcast(contents)

    def load_encoder() -> SentenceEncoder:
        import onnxruntime
        from tokenizers import Tokenizer

        model_bytes, tokenizer_bytes = broadcast_files.value
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(model_bytes, options)
        return SentenceEncoder(session, Tokenizer.from_buffer(tokenizer_bytes), window)

    digest = hashlib.sha256(b"".join(contents)).hexdigest()[:16]
    return TextModel(
        f"sentence model {digest}, window {window}",
        len(load_encoder()(["invoice"])[0]),
        load_encoder,
    )
