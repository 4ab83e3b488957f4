"""Sentiment scoring with a pretrained binary classifier, run on the executors.

Requires ``onnxruntime`` and ``tokenizers`` on the executors; the rest of the library does not.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame

from ordertide.operators.sentiment import MAX_INPUT_LENGTH, scored_text
from ordertide.schemas import DOUBLE
from ordertide.sources.files import exists, get_qualified_uri, resolve_worker_path

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"


@dataclass(frozen=True)
class PretrainedScorer:
    """Score each name with the model's confidence, negated unless the predicted label is positive.

    ``model_dir`` is a shared directory containing ``model.onnx`` and ``tokenizer.json``. The model takes
    ``input_ids``, ``attention_mask`` and optionally ``token_type_ids``, and returns logits.
    """

    model_dir: str
    positive_label: int = 1
    max_tokens: int = MAX_INPUT_LENGTH
    batch_size: int = 64

    def __call__(self, names_df: DataFrame) -> DataFrame:
        spark = names_df.sparkSession
        for filename in (MODEL_FILE, TOKENIZER_FILE):
            if not exists(spark, f"{self.model_dir}/{filename}"):
                raise FileNotFoundError(f"{self.model_dir} holds no {filename}")
        make_predict_fn = partial(self._load, get_qualified_uri(spark, self.model_dir))
        score_udf = predict_batch_udf(
            make_predict_fn, return_type=DOUBLE, batch_size=self.batch_size
        )
        # Names are small but expensive to score, so size-based partitioning would leave most cores idle.
        repartitioned_df = names_df.repartition(spark.sparkContext.defaultParallelism)
        return repartitioned_df.withColumn("sentiment_score", score_udf(scored_text()))

    def identity(self) -> str:
        return repr(self)

    def _load(self, uri: str) -> Callable[[np.ndarray], np.ndarray]:
        """Build the scoring function, once per Python worker."""
        import onnxruntime
        from tokenizers import Tokenizer

        file_system, folder = resolve_worker_path(uri)

        def read_file(filename: str) -> bytes:
            with file_system.open_input_stream(f"{folder}/{filename}") as stream:
                return stream.read()

        tokenizer = Tokenizer.from_buffer(read_file(TOKENIZER_FILE))
        tokenizer.enable_truncation(self.max_tokens)
        if tokenizer.padding is None:
            tokenizer.enable_padding()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(read_file(MODEL_FILE), options)
        encoding_attrs = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        input_attrs = {
            model_input.name: encoding_attrs[model_input.name]
            for model_input in session.get_inputs()
        }

        def predict(texts: np.ndarray) -> np.ndarray:
            encodings = tokenizer.encode_batch(texts.tolist())
            input_feed = {
                name: np.array(
                    [getattr(encoding, attr) for encoding in encodings], np.int64
                )
                for name, attr in input_attrs.items()
            }
            logits = session.run(None, input_feed)[0].astype(np.float64)
            confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            return np.where(
                logits.argmax(axis=1) == self.positive_label, confidence, -confidence
            )

        return predict
