"""Language identification using unigram models over a fixed subword vocabulary.

Each language assigns a probability to every token. The forward algorithm sums a text's likelihood over all its
segmentations, avoiding bias from a segmentation that favours one language. Tokens never cross whitespace, so the
likelihood factorises over words and each distinct word is scored once per block of texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.llm import arrays
from shiftledger.llm.corpus import repartition_if_small, tokenizer_file
from shiftledger.llm.segmentations import Lattice, Vocabulary
from shiftledger.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# Smoothing weights for the distribution pooled across languages and for the uniform distribution.
_POOLED, _EVEN = 0.02, 0.01
_BLOCK_BYTES = 16 * 2**20
_LATTICE_CELLS = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models for the sorted ``languages``. ``chances`` is the token-by-language probability matrix."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    chances: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its posterior probability for each text."""
        words, word_indices, word_counts = _words(texts)
        blocks = arrays.iter_block_slices(
            arrays.byte_lengths(words), _LATTICE_CELLS // min(len(self.languages), 32)
        )
        word_log_probs = np.zeros((len(self.languages), len(words)), np.float32)
        for block in blocks:
            word_log_probs[:, block] = (
                Lattice(self.vocabulary, words[block]).log_likelihoods(self.chances).T
            )
        word_log_probs[:, arrays.byte_lengths(words) == 1] = 0

        text_ids = arrays.lengths_to_segment_ids(word_counts)
        log_joint = (
            np.array(
                [
                    np.bincount(text_ids, row[word_indices], len(texts))
                    for row in word_log_probs
                ]
            )
            + self.log_priors[:, None]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predicted = pc.if_else(
            has_letter,
            pa.array(self.languages).take(log_joint.argmax(axis=0)),
            UNDETERMINED,
        )
        posterior = pc.if_else(
            has_letter, 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0), 0.0
        )
        return pa.StructArray.from_arrays(
            [predicted, posterior], ["lang_pred", "score"]
        )

    def expected_uses(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run the E-step: sum expected token counts over a partition of ``language``, ``word`` and ``count`` rows."""
        token_counts = np.zeros(self.chances.shape)
        for language, rows in _split_by_language(batches):
            probs = np.ascontiguousarray(self.chances[:, language])
            for block in arrays.iter_block_slices(
                arrays.byte_lengths(rows["word"]), _LATTICE_CELLS
            ):
                lattice = Lattice(
                    self.vocabulary, rows["word"][block].cast(pa.string())
                )
                token_counts[:, language] += lattice.expected_uses(
                    probs, rows["count"][block].to_numpy()
                )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(token_counts),
                "uses": token_counts[token_counts != 0],
            }
        )


def train_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    *,
    examples_per_language: int = 2_000,
    passes: int = 3,
) -> LanguageModel:
    """Fit token probabilities to ``text`` and ``lang`` with ``passes`` iterations of expectation maximisation.

    Each language is trained on at most ``examples_per_language`` full texts, sampled by hash. Rows with a null text
    or language are skipped, and more than ``MAX_LANGUAGES`` languages raises ``ValueError``. The vocabulary is fixed
    and defaults to ``byte_bpe_multi_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or Vocabulary.read(
        tokenizer_file("byte_bpe_multi_50k.tiktoken")
    )
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string")).dropna(
        subset=["text", "lang"]
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

    uniform = np.full(
        (len(vocabulary.pieces), len(doc_counts)),
        1 / len(vocabulary.pieces),
        np.float32,
    )
    model = LanguageModel(
        vocabulary, list(doc_counts), np.log(list(doc_counts.values())), uniform
    )
    if not doc_counts:
        return model
    examples = _sample_examples(labelled, doc_counts, examples_per_language)
    partial_counts = examples.mapInArrow(
        _count_words, "language int, word string, count long"
    )
    word_counts = repartition_if_small(
        materialize(
            partial_counts.groupBy("language", "word").agg(
                F.sum("count").alias("count")
            )
        )
    )
    for _ in range(passes):
        totals = (
            word_counts.mapInArrow(model.expected_uses, "cell long, uses double")
            .groupBy("cell")
            .sum("uses")
            .toArrow()
        )
        token_counts = uniform.astype(np.float64)
        token_counts.ravel()[totals[0].to_numpy()] += totals[1].to_numpy()
        probs = token_counts / token_counts.sum(axis=0)
        smoothed = (
            (1 - _POOLED - _EVEN) * probs
            + _POOLED * probs.mean(axis=1, keepdims=True)
            + _EVEN * uniform
        )
        model = replace(model, chances=smoothed.astype(np.float32))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language (``lang_pred``) and its probability (``score``) for each row.

    Predictions use only the text, which is never truncated. Texts that are null or contain no letters get ``und``
    with score 0, as do all texts if the model has no languages. Ties go to the language that sorts first. Duplicate
    rows and rows with null ids each get a result. Other columns are ignored, and empty input gives empty output.
    """
    if not model.languages:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    predicted = arrays.map_texts(
        model.predict, "lang_pred string, score double", _BLOCK_BYTES, F.col("text")
    )
    return docs.select("doc_id", predicted.alias("predicted")).select(
        "doc_id", "predicted.*"
    )


def _sample_examples(
    labelled: DataFrame, doc_counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` texts per language, prefiltering by hash so only slightly more are ranked."""
    language_index = (
        F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    )
    sample_key = F.pmod(
        F.xxhash64("doc_id", "text"),
        F.lit(list(doc_counts.values()))[F.col("language")],
    )
    window = Window.partitionBy("language").orderBy("draw", "text")
    return (
        labelled.withColumn("language", language_index)
        .select(
            "language",
            sample_key.alias("draw"),
            arrays.valid_text(F.col("text")).alias("text"),
        )
        .filter(F.col("draw") < 1.1 * max_examples + 10)
        .distinct()
        .withColumn("rank", F.row_number().over(window))
        .filter(F.col("rank") <= max_examples)
        .repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each word's index into them, and the word count per text.

    Words are lowercased, trimmed of digits and punctuation, and prefixed with a space to match the vocabulary.
    """
    words, word_counts = arrays.split_words(pc.utf8_lower(texts))
    words, word_indices = arrays.distinct(
        pc.ascii_trim(words, string.digits + string.punctuation)
    )
    return pc.binary_join_element_wise(" ", words, ""), word_indices, word_counts


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, rows in _split_by_language(batches):
        for block in arrays.iter_block_slices(
            arrays.byte_lengths(rows["text"]), _BLOCK_BYTES
        ):
            words, word_indices, _ = _words(rows["text"][block].cast(pa.string()))
            columns = {
                "language": np.full(len(words), language, "i4"),
                "word": words,
                "count": np.bincount(word_indices),
            }
            yield pa.record_batch(columns).filter(pc.not_equal(words, " "))
