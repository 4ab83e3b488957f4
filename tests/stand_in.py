"""A single-layer stub ONNX model with the inputs and outputs of a BERT classifier."""

from collections.abc import Mapping
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

from ordertide.models.pretrained import MODEL_FILE, TOKENIZER_FILE

SPECIAL_TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]"]
# ONNX enum values for tensor element types and attribute types.
FLOAT, INT64 = 1, 7
INT_ATTRIBUTE, STRING_ATTRIBUTE = 2, 3


def write_stub_model(weights: Mapping[str, int], model_dir: Path) -> None:
    """Write a tokenizer and a model whose positive logit is the sum of a text's word weights divided by 100."""
    tokens = [*SPECIAL_TOKENS, *sorted(weights)]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.BertNormalizer(strip_accents=False)
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.post_processor = processors.BertProcessing(
        ("[SEP]", vocabulary["[SEP]"]), ("[CLS]", vocabulary["[CLS]"])
    )
    # A binary classifier has no neutral class, so add a 0.5 bias to break ties deterministically.
    weights = {**weights, "[CLS]": 0.5}
    logits = np.array([[0.0, weights.get(token, 0) / 100] for token in tokens], "<f4")
    (model_dir / TOKENIZER_FILE).write_text(tokenizer.to_str(), encoding="utf-8")
    (model_dir / MODEL_FILE).write_bytes(_build_onnx_model(logits))


def _build_onnx_model(logits: np.ndarray) -> bytes:
    """Build a protobuf-serialised ONNX model. Integer keys are field numbers from ``onnx.proto``."""

    def make_node(
        op_type: str, inputs: list[str], output: str, *attributes: dict
    ) -> dict:
        return {1: inputs, 2: output, 4: op_type, 5: list(attributes)}

    def make_value_info(name: str, elem_type: int) -> dict:
        return {1: name, 2: {1: {1: elem_type}}}

    cast_attribute = {1: "to", 3: FLOAT, 20: INT_ATTRIBUTE}
    masked_sum_attribute = {1: "equation", 4: "ntc,nt->nc", 20: STRING_ATTRIBUTE}
    graph = {
        1: [
            make_node("Gather", ["table", "input_ids"], "per_token"),
            make_node("Cast", ["attention_mask"], "mask", cast_attribute),
            make_node("Einsum", ["per_token", "mask"], "logits", masked_sum_attribute),
        ],
        2: "stand_in",
        5: {1: list(logits.shape), 2: FLOAT, 8: "table", 9: logits.tobytes()},
        11: [
            make_value_info("input_ids", INT64),
            make_value_info("attention_mask", INT64),
        ],
        12: make_value_info("logits", FLOAT),
    }
    return _encode_message({1: 8, 7: graph, 8: {2: 13}})


def _encode_message(fields: dict) -> bytes:
    encoded = b""
    for field_number, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += _encode_varint(field_number << 3) + _encode_varint(value)
                continue
            payload = _encode_message(value) if isinstance(value, dict) else value
            payload = payload.encode() if isinstance(payload, str) else payload
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
