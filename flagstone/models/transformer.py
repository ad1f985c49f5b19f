"""Text embeddings from a pretrained sentence transformer exported to ONNX.

Requires `onnxruntime` (or `onnxruntime-gpu`) and `tokenizers` on the executors.
"""

from __future__ import annotations

import os
import posixpath
from dataclasses import dataclass
from typing import ClassVar, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from flagstone.models.features import (
    matrix_to_list_array,
    list_array_to_matrix,
    normalize_rows,
)

NETWORK_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"


@dataclass(frozen=True)
class TransformerEncoder:
    """Embeds each text by mean pooling the transformer's hidden states over all of its tokens.

    `model_dir` contains `model.onnx` and `tokenizer.json` and can be on any file system Spark supports. Spark
    copies the folder to each executor once, so different models need different folder names. Texts longer
    than `window` tokens are split into windows rather than truncated. `batch_size` is the number of
    windows per inference batch.
    """

    source: ClassVar[str] = "embedding"

    model_dir: str
    width: int = 384
    window: int = 256
    batch_size: int = 128
    normalize: bool = True

    def prepare(self, texts: DataFrame) -> DataFrame:
        texts.sparkSession.sparkContext.addFile(self.model_dir, recursive=True)

        @arrow_udf("array<double>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer, onnx_session = self._open()
            for batch in batches:
                yield matrix_to_list_array(
                    self.encode(
                        batch.fill_null("").to_pylist(), tokenizer, onnx_session
                    )
                )

        return texts.withColumn(self.source, encode("text"))

    def matrix(self, batch: pa.Array) -> np.ndarray:
        return list_array_to_matrix(batch, self.width)

    def _open(self):
        """Load the tokenizer and create the ONNX session, using the GPU Spark assigned to the task, if any."""
        import onnxruntime
        from tokenizers import Tokenizer

        task_context = TaskContext.get()
        local_dir = SparkFiles.get(posixpath.basename(self.model_dir.rstrip("/")))
        providers = ["CPUExecutionProvider"]
        if "CUDAExecutionProvider" in onnxruntime.get_available_providers():
            gpu = task_context.resources().get("gpu")
            providers.insert(
                0,
                (
                    "CUDAExecutionProvider",
                    {"device_id": int(gpu.addresses[0]) if gpu else 0},
                ),
            )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = task_context.cpus()
        onnx_session = onnxruntime.InferenceSession(
            os.path.join(local_dir, NETWORK_FILE), options, providers
        )
        return (
            Tokenizer.from_file(os.path.join(local_dir, TOKENIZER_FILE)),
            onnx_session,
        )

    def encode(self, texts: list[str], tokenizer, onnx_session) -> np.ndarray:
        """Return one embedding per text. Windows are batched by length to reduce padding."""
        tokenizer.no_padding()
        tokenizer.no_truncation()
        windows = []
        for row, encoding in enumerate(
            tokenizer.encode_batch(texts, add_special_tokens=False)
        ):
            encoding.truncate(self.window - tokenizer.num_special_tokens_to_add(False))
            first_window = tokenizer.post_process(encoding)
            windows += [
                (row, window.ids)
                for window in (first_window, *first_window.overflowing)
                if window.ids
            ]
        windows.sort(key=lambda window: len(window[1]))

        state_sums = np.zeros((len(texts), self.width))
        token_counts = np.zeros(len(texts))
        for start in range(0, len(windows), self.batch_size):
            rows, token_ids = zip(*windows[start : start + self.batch_size])
            mask = (
                np.arange(len(token_ids[-1]))
                < np.array([len(window) for window in token_ids])[:, None]
            )
            input_ids = np.zeros(mask.shape, np.int64)
            input_ids[mask] = np.concatenate(token_ids)
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": input_ids * 0,
            }
            hidden_states = onnx_session.run(
                None, {arg.name: inputs[arg.name] for arg in onnx_session.get_inputs()}
            )[0]
            np.add.at(
                state_sums,
                list(rows),
                hidden_states.sum(axis=1, where=mask[..., None], dtype=np.float64),
            )
            np.add.at(token_counts, list(rows), mask.sum(axis=1))
        return (
            normalize_rows(state_sums)
            if self.normalize
            else state_sums / np.maximum(token_counts, 1)[:, None]
        )
