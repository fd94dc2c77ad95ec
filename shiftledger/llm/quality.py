"""Score document quality with attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. Each passage is encoded, gated attention learns which
passages matter, and the score is a logistic function of their weighted mean encoding. A single bad passage can
therefore determine the score of a long document. See Ilse et al., "Attention-based Deep Multiple Instance Learning"
(2018).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm import arrays
from shiftledger.llm.corpus import sample_labelled_docs
from shiftledger.llm.passages import NUM_FEATURES, extract_passage_features
from shiftledger.session import materialize

Weights = dict[str, np.ndarray]

_ENCODED, _GATES = 24, 12
_WEIGHT_SHAPES = {
    "encoder": (NUM_FEATURES, _ENCODED),
    "encoder_bias": (1, _ENCODED),
    "content": (_ENCODED, _GATES),
    "gate": (_ENCODED, _GATES),
    "attention": (_GATES, 1),
    "output": (_ENCODED, 1),
    "output_bias": (1, 1),
}
_STEPS = 600
_BAGS_PER_STEP = 96
_LEARNING_RATE = 0.01
_DECAY = 1e-3
_BLOCK_BYTES = 2**18


class AttentionForwardPass:
    """Network activations for a batch of bags. ``bag_sizes`` splits ``passages`` into consecutive groups of rows."""

    def __init__(
        self, weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray
    ) -> None:
        self.weights, self.passages = weights, passages
        self.bag = arrays.lengths_to_segment_ids(bag_sizes)
        starts = arrays.lengths_to_offsets(bag_sizes)[:-1]
        self.encoded = np.tanh(passages @ weights["encoder"] + weights["encoder_bias"])
        self.content = np.tanh(self.encoded @ weights["content"])
        self.gate = (np.tanh(self.encoded @ weights["gate"] / 2) + 1) / 2
        attn_logits = (self.content * self.gate) @ weights["attention"]
        exp_logits = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[self.bag]
        )
        self.attention = exp_logits / np.add.reduceat(exp_logits, starts)[self.bag]
        self.pooled = np.add.reduceat(self.attention * self.encoded, starts)
        self.scores = arrays.logistic(
            (self.pooled @ weights["output"] + weights["output_bias"])[:, 0].astype(
                float
            )
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        grad_output = ((self.scores - labels) / len(labels)).astype(self.pooled.dtype)[
            :, None
        ]
        grad_pooled = (grad_output @ weights["output"].T)[self.bag]
        grad_attn_logits = self.attention * (
            grad_pooled * (self.encoded - self.pooled[self.bag])
        ).sum(axis=1, keepdims=True)
        grad_gated = grad_attn_logits @ weights["attention"].T
        grad_content = grad_gated * self.gate * (1 - self.content**2)
        grad_gate = grad_gated * self.content * self.gate * (1 - self.gate)
        grad_encoded = (
            self.attention * grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        grad_encoded *= 1 - self.encoded**2
        return {
            "encoder": self.passages.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0, keepdims=True),
            "content": self.encoded.T @ grad_content,
            "gate": self.encoded.T @ grad_gate,
            "attention": (self.content * self.gate).T @ grad_attn_logits,
            "output": self.pooled.T @ grad_output,
            "output_bias": grad_output.sum(axis=0, keepdims=True),
        }


@dataclass(frozen=True)
class QualityModel:
    """Network ``weights``, with the ``centre`` and ``spread`` used to standardize passage features."""

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray
    passage_words: int

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's score, passage count, and the index and weight of its highest-attention passage."""
        passages, bag_sizes = extract_passage_features(texts, self.passage_words)
        forward = AttentionForwardPass(
            self.weights,
            (passages.astype(float) - self.centre) / self.spread,
            bag_sizes,
        )
        starts = arrays.lengths_to_offsets(bag_sizes)[:-1]
        attention = forward.attention[:, 0]
        top_idx = np.lexsort((-attention, forward.bag))[starts]
        names = ["score", "n_passages", "top_passage", "top_attention"]
        return pa.StructArray.from_arrays(
            [forward.scores, bag_sizes, top_idx - starts, attention[top_idx]], names
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4_000,
    max_passages: int = 50_000,
    passage_words: int = 64,
    seed: int = 0,
) -> QualityModel:
    """Train the network on ``labels``, which has ``doc_id`` and ``label`` columns (1 means good quality).

    Training uses at most ``max_examples`` whole documents with at most ``max_passages`` passages in total. Only
    their features are collected to the driver, not their text. With no training examples, every text scores 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        passages, bag_sizes = extract_passage_features(texts, passage_words)
        return arrays.to_list_array(passages.ravel(), bag_sizes * NUM_FEATURES)

    features = arrays.map_texts(
        featurize, "array<float>", _BLOCK_BYTES, F.col("text")
    ).alias("features")
    examples = materialize(
        sample_labelled_docs(docs, labels, max_examples).select(
            "draw", "label", features
        )
    )
    num_values = F.size("features")
    cumulative_window = Window.orderBy("draw")
    within_budget = (
        examples.filter(num_values <= max_passages * NUM_FEATURES)
        .select("draw", F.sum(num_values).over(cumulative_window).alias("cells"))
        .filter(F.col("cells") <= max_passages * NUM_FEATURES)
    )
    table = examples.join(within_budget, "draw", "left_semi").toArrow().sort_by("draw")
    if not table.num_rows:
        zero_weights = {name: np.zeros(shape) for name, shape in _WEIGHT_SHAPES.items()}
        return QualityModel(
            zero_weights, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), passage_words
        )

    feature_lists = table["features"].combine_chunks()
    passages = feature_lists.flatten().to_numpy().reshape(-1, NUM_FEATURES)
    bag_sizes = arrays.list_lengths(feature_lists) // NUM_FEATURES
    # Keep the scale away from zero so features that are rare in training are not over-amplified when they occur.
    mean = passages.mean(axis=0)
    scale = passages.std(axis=0) + 0.1
    weights = _fit(
        (passages - mean) / scale,
        bag_sizes,
        table["label"].to_numpy(),
        np.random.default_rng(seed),
    )
    return QualityModel(weights, mean, scale, passage_words)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``n_passages``, ``top_passage`` and ``top_attention`` per row.

    ``predicted`` is 1 when the score is at least 0.5. Attention ties go to the earliest passage. The score depends
    only on the text, which is never truncated. A null or empty text counts as one empty passage. Duplicate rows and
    null ids are each scored, other columns are ignored, and empty input produces empty output.
    """
    result_schema = (
        "score double, n_passages long, top_passage long, top_attention double"
    )
    scored = docs.select(
        "doc_id",
        arrays.map_texts(model.judge, result_schema, _BLOCK_BYTES, F.col("text")).alias(
            "it"
        ),
    )
    predicted = (F.col("it.score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        "it.score",
        predicted,
        "it.n_passages",
        "it.top_passage",
        "it.top_attention",
    )


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialize small random weights, scaled by each layer's fan-in."""
    return {
        name: rng.normal(0, 0.5 / np.sqrt(max(shape)), shape).astype("f4")
        for name, shape in _WEIGHT_SHAPES.items()
    }


def _fit(
    passages: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> Weights:
    """Train with Adam on random mini-batches of bags, using weight decay and a learning rate that decays to zero."""
    weights = init_weights(rng)
    starts = arrays.lengths_to_offsets(bag_sizes)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step in range(1, _STEPS + 1):
        batch = rng.choice(
            len(bag_sizes), min(_BAGS_PER_STEP, len(bag_sizes)), replace=False
        )
        forward = AttentionForwardPass(
            weights,
            passages[arrays.concat_ranges(starts[batch], bag_sizes[batch])],
            bag_sizes[batch],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in forward.gradients(labels[batch]).items():
            grad += _DECAY * weights[name]
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
            second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
