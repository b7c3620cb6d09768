"""Test inference from an exported BERT-style model directory, using a tiny synthetic model and vocabulary."""

import json

import numpy as np
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

from crowdtape.operators.pretrained import OnnxModel, PretrainedClassifier
from tests.support import collect_tuples

# Each token's contribution to the (positive, negative, neutral) logits. Unmasked padding would dominate the result.
TOKENS = {
    "[UNK]": (0, 0, 0),
    "[PAD]": (0, 1000, 0),
    "[CLS]": (0, 0, 0.25),
    "[SEP]": (0, 0, 0.5),
    "gain": (1, 0, 0),
    "##s": (1, 0, 0),
    "loss": (0, 3, 0),
}
FLOAT, INT64 = 1, 7


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        value = value.encode() if isinstance(value, str) else value
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            encoded += (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
    return encoded


def build_onnx_graph():
    """Build a serialized ONNX model that sums token and token-type embeddings where the attention mask is 1."""

    def make_node(op_type, inputs, output, **attributes):
        attribute_fields = [
            (5, encode_protobuf((1, name), (3, value), (20, 2)))
            for name, value in attributes.items()
        ]
        return 1, encode_protobuf(
            *((1, name) for name in inputs),
            (2, output),
            (4, op_type),
            *attribute_fields,
        )

    def make_initializer(name, values, dtype=FLOAT):
        array = np.array(values, np.float32 if dtype == FLOAT else np.int64)
        return 5, encode_protobuf(
            *((1, size) for size in array.shape),
            (2, dtype),
            (8, name),
            (9, array.tobytes()),
        )

    def make_value_info(name, dtype):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, dtype)))))
        )

    graph = encode_protobuf(
        make_node("Gather", ["words", "input_ids"], "of_words"),
        make_node("Gather", ["types", "token_type_ids"], "of_types"),
        make_node("Gather", ["masks", "attention_mask"], "mask"),
        make_node("Add", ["of_words", "of_types"], "vectors"),
        make_node("Mul", ["vectors", "mask"], "masked"),
        make_node("ReduceSum", ["masked", "axes"], "logits", keepdims=0),
        (2, "sum"),
        make_initializer("words", list(TOKENS.values())),
        make_initializer("types", [(0, 0, 0), (0, 1000, 0)]),
        make_initializer("masks", [[0], [1]]),
        make_initializer("axes", [1], INT64),
        *(
            (11, make_value_info(name, INT64))
            for name in ("input_ids", "attention_mask", "token_type_ids")
        ),
        (12, make_value_info("logits", FLOAT)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


@pytest.fixture
def model(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordPiece(
            {token: i for i, token in enumerate(TOKENS)}, unk_token="[UNK]"
        )
    )
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        normalizers.BertNormalizer(),
        pre_tokenizers.BertPreTokenizer(),
    )
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 3), ("[CLS]", 2))
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_onnx_graph())
    labels = dict(enumerate(["Positive", "Negative", "Neutral"]))
    (tmp_path / "config.json").write_text(
        json.dumps({"id2label": labels, "pad_token_id": 1})
    )
    return OnnxModel.load(spark, str(tmp_path))


def test_long_text_is_truncated_to_256_tokens_including_special_tokens(model):
    assert model.logits(["gain " * 254 + "loss " * 50]).tolist() == [[254, 0, 0.75]]


def test_padding_does_not_affect_logits(model):
    texts = ["", "Gains!", "loss " * 30]
    assert model.logits(texts).tolist() == [
        model.logits([text])[0].tolist() for text in texts
    ]


def test_loaded_model_classifies_on_executors(spark, model):
    texts = spark.createDataFrame(
        list(enumerate(["GAINS", "gains, loss", None])), "number int, text string"
    )
    predictions = PretrainedClassifier(spark, model).classify(texts, ["number"])
    assert collect_tuples(predictions, "number", "model_label") == [
        (0, "positive"),
        (1, "negative"),
        (2, "neutral"),
    ]
