"""Word and subword input features for the toxicity network.

A word's features are the word itself, its prefixes of three to eight bytes, and its byte 4-grams.
Each known feature has a learned embedding and an `evidence` score: how much more likely a labelled
document is to be toxic if it contains the feature (as in Wang and Manning, 2012). This score lets
the network learn from a few hundred labels, where embeddings alone would overfit.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from adtally.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
    splitmix64,
    spans,
)
from adtally.llm.words import WordSpans, is_letter

VECTOR_SIZE = 6
CHANNELS = 2 * VECTOR_SIZE + 3

# Column index shared by all out-of-vocabulary features.
UNKNOWN = -1

_STEM_BYTES = np.arange(3, 9)
_GRAM_BYTES = 4

# Smoothing pseudo-count added to each feature, split between the classes by their prior.
_PRIOR_DOCUMENTS = 4


@dataclass(frozen=True)
class EncodedTexts:
    """Texts encoded as word ids (`numbers`), with the features of each distinct word.

    The `features` of word i run from `feature_bounds[i]` to the next offset, whole-word hash first.
    """

    numbers: np.ndarray
    bounds: np.ndarray
    features: np.ndarray
    feature_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        """Tokenize texts into lowercase runs of letters and digits, and extract their features."""
        words = WordSpans.split(pc.utf8_lower(texts), is_letter)
        word_ids, hashes = pd.factorize(words.hashes())
        token_indices = np.empty(len(hashes), np.int64)
        token_indices[word_ids] = np.arange(len(word_ids))
        starts = words.starts[token_indices]
        lengths = words.lengths[token_indices]
        stem_counts = np.searchsorted(_STEM_BYTES, lengths, side="right")
        ngram_counts = np.maximum(lengths - _GRAM_BYTES + 1, 1)
        offsets = counts_to_offsets(1 + stem_counts + ngram_counts)
        features = np.empty(offsets[-1], np.uint64)
        features[offsets[:-1]] = hashes
        stem_bytes = words.read(
            np.repeat(starts, stem_counts), spans(_STEM_BYTES[0], stem_counts)
        )
        features[spans(offsets[:-1] + 1, stem_counts)] = splitmix64(stem_bytes)
        ngram_sizes = np.repeat(np.minimum(lengths, _GRAM_BYTES), ngram_counts)
        ngram_bytes = words.read(spans(starts, ngram_counts), ngram_sizes)
        features[spans(offsets[1:] - ngram_counts, ngram_counts)] = splitmix64(
            ~ngram_bytes
        )
        return cls(word_ids, words.bounds, features, offsets)

    def document_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features in ascending order and their document frequencies."""
        text_ids, word_ids = _distinct_pairs(
            offsets_to_row_indices(self.bounds), self.numbers
        )
        codes, features = pd.factorize(self.features, sort=True)
        feature_counts = np.diff(self.feature_bounds)[word_ids]
        word_codes = codes[spans(self.feature_bounds[word_ids], feature_counts)]
        _, text_codes = _distinct_pairs(np.repeat(text_ids, feature_counts), word_codes)
        return features, np.bincount(text_codes).astype(np.int32)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class Lexicon:
    """The feature vocabulary. `counts` and `vectors` have an extra column for unknown features."""

    features: pd.Index
    counts: np.ndarray
    toxic_share: float
    vectors: np.ndarray

    @classmethod
    def count(
        cls,
        labelled_batches: Iterable[tuple[EncodedTexts, int]],
        rng: np.random.Generator,
    ) -> Lexicon:
        """Build a lexicon of the features that occur in at least two labelled texts.

        Embeddings of rare features are initialized near zero.
        """
        features = np.empty(0, np.uint64)
        counts = np.empty((2, 0), np.int32)
        class_counts = np.zeros(2)
        for encoded, label in labelled_batches:
            batch_features, batch_counts = encoded.document_counts()
            positions = np.searchsorted(features, batch_features)
            is_new = positions == np.searchsorted(
                features, batch_features, side="right"
            )
            features = np.insert(features, positions[is_new], batch_features[is_new])
            counts = np.insert(counts, positions[is_new], 0, axis=1)
            counts[label, np.searchsorted(features, batch_features)] += batch_counts
            class_counts[label] += len(encoded.bounds) - 1
        is_frequent = counts[0] + counts[1] > 1
        counts = np.pad(counts[:, is_frequent], [(0, 0), (0, 1)])
        doc_freq = counts.sum(axis=0)
        vectors = rng.normal(
            0, 0.1 * doc_freq / (doc_freq + 50), (VECTOR_SIZE, len(doc_freq))
        ).astype("f4")
        return cls(
            pd.Index(features[is_frequent]),
            counts,
            float(class_counts[1] / class_counts.sum()),
            vectors,
        )

    def evidence(self, without: int | None = None) -> np.ndarray:
        """Return each feature's toxicity log-odds ratio minus one standard error, clipped at zero.

        For a training text, its label must be passed as `without` to get leave-one-out counts. The
        text is then scored like an unseen one, which prevents label leakage into its inputs.
        """
        clean, toxic = np.maximum(self.counts - (np.arange(2) == without)[:, None], 0)
        clean = clean + _PRIOR_DOCUMENTS * (1 - self.toxic_share)
        toxic = toxic + _PRIOR_DOCUMENTS * self.toxic_share
        log_odds_ratio = np.log(
            toxic / clean * (1 - self.toxic_share) / self.toxic_share
        )
        return np.maximum(log_odds_ratio - np.sqrt(1 / toxic + 1 / clean), 0).astype(
            np.float32
        )

    def look_up(self, encoded: EncodedTexts) -> np.ndarray:
        """Return the column index of each feature in `encoded`."""
        return self.features.get_indexer(encoded.features)

    def embed(
        self, columns: np.ndarray, offsets: np.ndarray, evidence: np.ndarray
    ) -> np.ndarray:
        """Build the (channel, word) input matrix from the words' feature columns and evidence.

        The channels are the whole-word embedding, the mean embedding of all the word's features,
        the whole-word evidence, the maximum evidence, and a constant bias.
        """
        starts = offsets[:-1]
        inputs = np.ones((CHANNELS, len(starts)), np.float32)
        for channel, values in enumerate(self.vectors):
            values = values[columns]
            inputs[channel] = values[starts]
            inputs[VECTOR_SIZE + channel] = np.add.reduceat(values, starts) / np.diff(
                offsets
            )
        inputs[-3], inputs[-2] = evidence[starts], np.maximum.reduceat(evidence, starts)
        return inputs

    def descend(
        self, columns: np.ndarray, offsets: np.ndarray, input_step: np.ndarray
    ) -> None:
        """Backpropagate a gradient descent step through `embed`, updating the vectors in place."""
        sizes = np.diff(offsets)
        for channel, values in enumerate(self.vectors):
            updates = np.repeat(
                input_step[VECTOR_SIZE + channel] / sizes, sizes
            ).astype(np.float32)
            updates[offsets[:-1]] += input_step[channel]
            np.subtract.at(values, columns, updates)
        self.vectors[:, UNKNOWN] = 0
