"""Run inference on the executors with a pretrained language model, such as BERT fine-tuned on financial text."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf

from crowdtape.functions.sentiment import model_columns
from crowdtape.functions.text import or_empty
from crowdtape.operators.classifier import MAX_TOKENS
from crowdtape.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A self-contained ONNX file cannot be larger than 2 GiB, which also limits the broadcast size.
MAX_MODEL_BYTES = 2**31 - 1


class TextModel(Protocol):
    """A picklable model that is loaded lazily on first use."""

    labels: Sequence[str]

    def logits(self, texts: list[str]) -> np.ndarray:
        """Return logits with one row per text and one column per label."""


@dataclass
class OnnxModel:
    """An ONNX sequence classifier and its tokenizer. Requires `onnxruntime` and `tokenizers`."""

    graph: bytes = field(repr=False)
    tokenizer_json: str = field(repr=False)
    labels: Sequence[str]
    pad_token_id: int = 0
    max_tokens: int = MAX_TOKENS

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, max_tokens: int = MAX_TOKENS
    ) -> OnnxModel:
        """Read an exported model: `model.onnx`, `tokenizer.json`, and `config.json` with its `id2label`."""

        def read_bytes(filename: str) -> bytes:
            file_df = spark.read.format("binaryFile").load(f"{model_dir}/{filename}")
            row = (
                file_df.where(col("length") <= MAX_MODEL_BYTES)
                .select("content")
                .first()
            )
            if row is None:
                raise ValueError(
                    f"{model_dir}/{filename} is empty or larger than {MAX_MODEL_BYTES} bytes"
                )
            return bytes(row.content)

        config = json.loads(read_bytes("config.json"))
        labels = [
            config["id2label"][str(label_id)]
            for label_id in range(len(config["id2label"]))
        ]
        tokenizer_json = read_bytes("tokenizer.json").decode()
        return cls(
            read_bytes("model.onnx"),
            tokenizer_json,
            labels,
            config.get("pad_token_id") or 0,
            max_tokens,
        )

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.graph, options, providers=["CPUExecutionProvider"]
        )

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.enable_truncation(self.max_tokens)
        tokenizer.no_padding()
        return tokenizer

    def logits(self, texts: list[str]) -> np.ndarray:
        """Tokenize the texts, pad to the longest sequence and run the ONNX graph."""
        token_ids = [encoding.ids for encoding in self._tokenizer.encode_batch(texts)]
        lengths = np.array([len(ids) for ids in token_ids])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.full(mask.shape, self.pad_token_id, dtype=np.int64)
        ids[mask] = np.concatenate(token_ids)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        return self._session.run(
            None, {spec.name: inputs[spec.name] for spec in self._session.get_inputs()}
        )[0]


def predict(model: TextModel, texts: pd.Series, batch_size: int) -> pd.DataFrame:
    """Return the most likely `label` for each text and its probability `conf`.

    Texts are batched by length to minimize padding.
    """
    sorted_indices = np.argsort(texts.str.len().to_numpy(), kind="stable")
    logits = np.empty((len(texts), len(model.labels)))
    for start in range(0, len(texts), batch_size):
        batch_indices = sorted_indices[start : start + batch_size]
        logits[batch_indices] = model.logits(texts.iloc[batch_indices].tolist())
    confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    return pd.DataFrame(
        {
            "label": np.asarray(model.labels, dtype=object)[logits.argmax(axis=1)],
            "conf": confidence,
        }
    )


class PretrainedClassifier:
    """Applies a `TextModel` to Arrow batches. The model is broadcast, so each worker loads it only once."""

    def __init__(self, spark: SparkSession, model: TextModel, batch_size: int = 32):
        # Broadcasts pickle classes by reference. Cloudpickle also serializes classes that executors cannot import.
        pickled_model = cloudpickle.dumps(model)
        if len(pickled_model) > MAX_MODEL_BYTES:
            raise ValueError(
                "The model is too large to broadcast; let it read its weights from a shared folder"
            )
        self._shipped = spark.sparkContext.broadcast({"pickled": pickled_model})
        self._batch_size = batch_size

    def classify(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the key columns, `model_label`, `model_conf` and `model_signed` for each row, without a shuffle."""
        model_broadcast = self._shipped
        batch_size = self._batch_size

        @pandas_udf("label string, conf double")
        def run_model(batch: pd.Series) -> pd.DataFrame:
            worker_cache = model_broadcast.value
            if "model" not in worker_cache:
                worker_cache["model"] = cloudpickle.loads(worker_cache.pop("pickled"))
            return predict(worker_cache["model"], batch, batch_size)

        predictions = texts.select(
            *keys, run_model(or_empty("text")).alias("predicted")
        )
        return predictions.select(
            *keys, *model_columns(col("predicted.label"), col("predicted.conf"))
        )
