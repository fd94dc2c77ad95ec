"""Toxicity scoring on text that is first deobfuscated to undo leetspeak, spacing and repetition.

The model is a logistic regression whose features (``cues``) are the deobfuscated words and their prefixes. Weights
are non-negative, so an insult cannot be hidden by padding it with harmless text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm import arrays
from shiftledger.llm.corpus import sample_labelled_docs, repartition_if_small
from shiftledger.llm.deobfuscation import (
    BLOCK_BYTES,
    CharacterModel,
    train_character_model,
)
from shiftledger.session import materialize

# A word's features are the word with a trailing space, and its prefixes of these lengths.
_STEM_LENGTHS = range(3, 10)
# Feature selection thresholds: minimum toxic-to-clean frequency ratio and minimum G statistic.
_LEAST_LIFT, _LEAST_EVIDENCE = 4.0, 8.0
# Per-text cap on the occurrences of a feature that count towards its G statistic.
_MIN_FEATURE_COUNT = 4
_SPARSITY = 0.01
_SHRINKAGE = 0.2
_FITTING_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier whose log odds are ``bias`` plus the sum of ``weight * log1p(count)`` over all features."""

    characters: CharacterModel
    cues: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic."""

        def score_batch(texts: pa.Array) -> pa.Array:
            _, row_idx, feature_idx, counts = _extract_feature_counts(
                texts, self.characters, self.cues
            )
            weighted_sums = np.bincount(
                row_idx, self.weights[feature_idx] * np.log1p(counts), len(texts)
            )
            return pa.array(arrays.logistic(self.bias + weighted_sums))

        return arrays.map_texts(score_batch, "double", BLOCK_BYTES, text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Train the character model on all ``docs`` and the classifier on at most ``max_examples`` labelled ones.

    ``labels`` has a ``doc_id`` and a ``label`` (1 for toxic). The regression uses at most ``max_features`` features,
    and only their per-example counts are collected to the driver. If either class is missing, no features are
    selected and every text scores the smoothed fraction of toxic examples, which is 1/3 with no examples at all.
    """
    characters = train_character_model(docs)
    sample = sample_labelled_docs(docs, labels, max_examples).withColumn(
        "text", arrays.valid_text(F.col("text"))
    )
    examples = repartition_if_small(materialize(sample))
    vocabulary, g_statistics = _select_features(examples, characters, max_features)

    def count_features(texts: pa.Array) -> pa.Array:
        _, row_idx, feature_idx, counts = _extract_feature_counts(
            texts, characters, vocabulary
        )
        entries = pa.StructArray.from_arrays([feature_idx, counts], ["cue", "times"])
        return arrays.to_list_array(entries, np.bincount(row_idx, minlength=len(texts)))

    feature_counts = arrays.map_texts(
        count_features,
        "array<struct<cue: long, times: long>>",
        BLOCK_BYTES,
        F.col("text"),
    )
    table = (
        examples.select("draw", "label", feature_counts.alias("seen"))
        .toArrow()
        .sort_by("draw")
    )
    entries = table["seen"].combine_chunks()
    feature_idx, counts = (field.to_numpy() for field in entries.flatten().flatten())
    row_idx = arrays.lengths_to_segment_ids(arrays.list_lengths(entries))
    # Scaling a feature up weakens its regularisation, so the fit prefers features with a high G statistic.
    scales = g_statistics / _LEAST_EVIDENCE
    weights, bias = _fit_logistic_regression(
        row_idx,
        feature_idx,
        np.log1p(counts) * scales[feature_idx],
        table["label"].to_numpy(),
        len(vocabulary),
    )
    return ToxicityModel(
        characters,
        vocabulary.filter(weights > 0),
        (weights * scales)[weights > 0],
        bias,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted``, which is 1 if the score is at least 0.5.

    Only the text is scored, and it is never truncated. Null and empty texts score like any text without features.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns an empty result.
    """
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all columns unchanged."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _select_features(
    examples: DataFrame, characters: CharacterModel, max_features: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the features most significantly overrepresented in toxic examples, and their G statistics."""
    num_toxic, num_clean = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not num_toxic or not num_clean:
        return pa.array([], pa.string()), np.zeros(0)
    toxic, clean = F.sum("toxic"), F.sum("clean")
    pooled_rate = (toxic + clean) / (num_toxic + num_clean)
    g_statistic = 2 * (
        toxic * F.log(toxic / num_toxic / pooled_rate)
        + clean * F.zeroifnull(F.log(clean / num_clean / pooled_rate))
    )
    count_frequencies = arrays.with_memory_release(
        partial(_count_feature_frequencies, characters=characters)
    )
    selected = (
        examples.mapInArrow(count_frequencies, "cue string, toxic long, clean long")
        .groupBy("cue")
        .agg(
            g_statistic.alias("evidence"),
            (toxic / num_toxic >= clean / num_clean * _LEAST_LIFT).alias("is_lifted"),
        )
        .filter(F.col("is_lifted") & (F.col("evidence") >= _LEAST_EVIDENCE))
        .orderBy(F.desc("evidence"), "cue")
        .take(max_features)
    )
    return pa.array([row.cue for row in selected], pa.string()), np.array(
        [row.evidence for row in selected]
    )


def _count_feature_frequencies(
    batches: Iterator[pa.RecordBatch], characters: CharacterModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in arrays.iter_block_slices(
            arrays.byte_lengths(batch["text"]), BLOCK_BYTES
        ):
            vocabulary, row_idx, feature_idx, counts = _extract_feature_counts(
                batch["text"][block].cast(pa.string()), characters
            )
            is_toxic, capped_counts = batch["label"][block].to_numpy()[
                row_idx
            ] == 1, np.minimum(counts, _MIN_FEATURE_COUNT)
            toxic, clean = (
                np.bincount(
                    feature_idx[mask], capped_counts[mask], len(vocabulary)
                ).astype(int)
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch({"cue": vocabulary, "toxic": toxic, "clean": clean})


def _extract_feature_counts(
    texts: pa.Array, characters: CharacterModel, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and a sparse count matrix as row indices, feature indices and counts.

    ``vocabulary`` defaults to all features found in ``texts``.
    """
    deobfuscated, term_idx, terms_per_text = characters.read(texts)
    word_lists = pc.split_pattern_regex(deobfuscated, r"[^\pL\pM\pN]+")
    words = pc.binary_join_element_wise(word_lists.flatten(), " ", "")
    candidates = pa.concat_arrays(
        [
            words,
            *(pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS),
        ]
    )
    if vocabulary is None:
        vocabulary = pc.unique(candidates.filter(pc.not_equal(candidates, " ")))

    vocab_idx = (
        pc.index_in(candidates, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_LENGTHS), -1)
        .T
    )
    # Skip prefixes equal to the whole-word feature, so that short words are counted once.
    is_distinct = vocab_idx != vocab_idx[:, :1]
    is_distinct[:, 0] = True
    word_idx, variant_idx = np.nonzero((vocab_idx >= 0) & is_distinct)
    features_per_term = np.bincount(
        arrays.lengths_to_segment_ids(arrays.list_lengths(word_lists))[word_idx],
        minlength=len(deobfuscated),
    )

    matches = np.flatnonzero((features_per_term > 0)[term_idx])
    lengths = features_per_term[term_idx[matches]]
    feature_idx = vocab_idx[word_idx, variant_idx][
        arrays.concat_ranges(
            arrays.lengths_to_offsets(features_per_term)[term_idx[matches]], lengths
        )
    ]
    row_idx = np.repeat(
        arrays.lengths_to_segment_ids(terms_per_text)[matches], lengths
    ).astype(np.int64)
    packed_pairs, counts = np.unique(row_idx << 32 | feature_idx, return_counts=True)
    return vocabulary, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, counts


def _fit_logistic_regression(
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights by accelerated projected gradient descent."""
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
    if not num_features:
        return np.zeros(0), float(prior)
    # Model the bias as the weight of an extra constant feature.
    row_idx = np.append(row_idx, np.arange(len(labels)))
    feature_idx = np.append(feature_idx, np.full(len(labels), num_features))
    values = np.append(values, np.ones(len(labels)))
    is_feature = np.arange(num_features + 1) < num_features
    curvature = (
        np.bincount(feature_idx, values * np.bincount(row_idx, values)[row_idx]) / 4
        + _SHRINKAGE
    )
    weights = lookahead = np.where(is_feature, 0, prior)
    for step in range(_FITTING_STEPS):
        errors = (
            arrays.logistic(np.bincount(row_idx, lookahead[feature_idx] * values))
            - labels
        )
        gradient = np.bincount(feature_idx, errors[row_idx] * values) + is_feature * (
            _SPARSITY + _SHRINKAGE * lookahead
        )
        new_weights = np.maximum(
            lookahead - gradient / curvature, np.where(is_feature, 0, -np.inf)
        )
        weights, lookahead = new_weights, new_weights + (
            new_weights - weights
        ) * step / (step + 3)
    return weights[:-1], float(weights[-1])
