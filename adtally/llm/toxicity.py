"""Scoring documents for toxicity with a recurrent network that reads overlapping windows of words.

A document is as toxic as its worst window, so one abusive passage in a long text is found. Labels
name documents and not windows, so training alternates between finding each document's worst window
and fitting the network to those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from adtally.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    release_unused_memory,
    spans,
    iter_text_slices,
)
from adtally.llm.frames import unnest_columns, nest_columns
from adtally.llm.lexicon import CHANNELS, UNKNOWN, Lexicon, EncodedTexts
from adtally.llm.recurrent import Adam, Weights, compute_gradients, init_weights, read
from adtally.llm.training import Sample, SampleLimit, sample_labelled_documents, sigmoid

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_SLICE_BYTES = 2 << 20
_WINDOW_BATCH_SIZE = 512
_MIN_STEPS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """The size of the network and the course of its training.

    `doubt` is the share of toxic labels that the text is not expected to explain. Allowing for them
    keeps the network from learning to blame harmless words. `dropout` is the share of features
    hidden in each step, so that a word is also recognized from some of its characters.
    """

    units: int = 12
    passes: int = 2
    steps: int = 150
    batch: int = 64
    rate: float = 0.01
    vector_rate: float = 0.5
    doubt: float = 0.1
    dropout: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class _Windows:
    """Windows that cover every word. Text i has those from `bounds[i]` to `bounds[i + 1]`."""

    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def over(cls, spelling: EncodedTexts) -> _Windows:
        words = np.diff(spelling.bounds)
        last = np.maximum(words - WINDOW_WORDS, 0)
        counts = (words > 0) - (-last // WINDOW_STRIDE)
        text = offsets_to_row_indices(counts_to_offsets(counts))
        starts = spelling.bounds[text] + np.minimum(
            spans(0, counts) * WINDOW_STRIDE, last[text]
        )
        return cls(
            starts, np.minimum(words, WINDOW_WORDS)[text], counts_to_offsets(counts)
        )

    def words(self, chosen: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places (step, window) of some windows' words, and which of them are present."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        present = steps < self.sizes[chosen]
        return self.starts[chosen] + steps * present, present

    def highest(self, values: np.ndarray) -> np.ndarray:
        """For each text that has words, its window with the greatest value."""
        return np.lexsort((-values, offsets_to_row_indices(self.bounds)))[
            self.bounds[:-1][self.worded]
        ]

    @property
    def worded(self) -> np.ndarray:
        return np.diff(self.bounds) > 0


def _compute_logits(
    weights: Weights, inputs: np.ndarray, spelling: EncodedTexts, windows: _Windows
) -> np.ndarray:
    logits = np.empty(len(windows.starts))
    for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
        some = slice(start, start + _WINDOW_BATCH_SIZE)
        places, present = windows.words(some)
        given = inputs.take(spelling.numbers[places], axis=1).swapaxes(0, 1)
        logits[some] = read(weights, given, present).logits
    return logits


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network, whose logits `shift` moves to the true share of toxic documents.

    Without examples of both labels there is no network, and `shift` alone gives the score.
    """

    shift: float
    lexicon: Lexicon | None = None
    weights: Weights | None = None

    def scores(self, batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        """The scores of each batch of texts."""
        evidence = self.lexicon and self.lexicon.evidence()
        for texts in batches:
            parts = (
                EncodedTexts.of(part) for part in iter_text_slices(texts, _SLICE_BYTES)
            )
            yield np.concatenate([self._score(part, evidence) for part in parts])

    def score(self, text: Column | str) -> Column:
        """The probability that a whole text is toxic."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(pa.array, self.scores(batches))

        # This keeps the optimizer from running the network a second time for a filter.
        return toxicity.asNondeterministic()(text)

    def _score(self, spelling: EncodedTexts, evidence: np.ndarray | None) -> np.ndarray:
        windows, worst = _Windows.over(spelling), 0
        if self.lexicon:
            columns = self.lexicon.look_up(spelling)
            inputs = self.lexicon.embed(
                columns, spelling.feature_bounds, evidence[columns]
            )
            logits = _compute_logits(self.weights, inputs, spelling, windows)
            worst = logits[windows.highest(logits)]
        scores = np.zeros(len(windows.worded))
        scores[windows.worded] = sigmoid(worst + self.shift)
        return scores


@dataclass(frozen=True)
class _Examples:
    """One window per text: the ragged feature `columns` of its words, end to end."""

    columns: np.ndarray
    feature_bounds: np.ndarray
    windows: _Windows

    @classmethod
    def worst(
        cls,
        spellings: Iterator[EncodedTexts],
        lexicon: Lexicon,
        label: int,
        weights: Weights | None,
    ) -> _Examples:
        """The window that the network finds worst or, before there is one, the evidence does."""
        evidence = lexicon.evidence(without=label)
        found = []
        for spelling in spellings:
            columns = lexicon.look_up(spelling)
            windows = _Windows.over(spelling)
            inputs = lexicon.embed(columns, spelling.feature_bounds, evidence[columns])
            if weights:
                badness = _compute_logits(weights, inputs, spelling, windows)
            else:
                places, present = windows.words(slice(None))
                badness = (inputs[-2, spelling.numbers[places]] ** 4 * present).sum(
                    axis=0
                )
            chosen = windows.highest(badness)
            words = spelling.numbers[
                spans(windows.starts[chosen], windows.sizes[chosen])
            ]
            sizes = np.diff(spelling.feature_bounds)[words]
            kept = columns[spans(spelling.feature_bounds[words], sizes)]
            found.append((kept, sizes, windows.sizes[chosen]))
        columns, sizes, words = (
            np.concatenate(part) for part in zip(*found, strict=True)
        )
        windows = _Windows(
            counts_to_offsets(words)[:-1], words, np.arange(len(words) + 1)
        )
        return cls(columns, counts_to_offsets(sizes), windows)

    def draw(self, random: np.random.Generator, count: int) -> tuple[np.ndarray, ...]:
        """Random windows: their feature columns, features per word, and present steps.

        Each is rotated at random, so that the network meets a telling word at every place.
        """
        chosen = random.integers(len(self.windows.starts), size=(count, 1))
        steps = np.arange(WINDOW_WORDS)
        lengths = self.windows.sizes[chosen]
        present = steps < lengths
        rotated = (steps + random.integers(lengths)) % lengths
        words = (self.windows.starts[chosen] + rotated)[present]
        sizes = self.feature_bounds[words + 1] - self.feature_bounds[words]
        return self.columns[spans(self.feature_bounds[words], sizes)], sizes, present


def train(sample: Sample, training: TrainingConfig = TrainingConfig()) -> ToxicityModel:
    """Train on a sample labelled 0 and 1, in batches that hold as many of each."""
    shift = float(
        np.log((sample.totals.get(1, 0) + 0.5) / (sample.totals.get(0, 0) + 1))
    )

    def spelled(label: int) -> Iterator[EncodedTexts]:
        return map(
            EncodedTexts.of,
            iter_text_slices(sample.texts.filter(sample.labels == label)),
        )

    if not all(any(len(part.numbers) for part in spelled(label)) for label in (0, 1)):
        return ToxicityModel(shift)
    random = np.random.default_rng(training.seed)
    lexicon = Lexicon.count(
        ((part, label) for label in (0, 1) for part in spelled(label)), random
    )
    evidence = [lexicon.evidence(without=label) for label in (0, 1)]

    # With few examples, further steps would only learn them by heart.
    steps = min(training.steps, _MIN_STEPS + np.bincount(sample.labels).min() // 2)
    weights = init_weights(random, CHANNELS, training.units)
    optimizer = Adam(weights)
    half = training.batch // 2
    for done in range(training.passes):
        pools = [
            _Examples.worst(spelled(y), lexicon, y, weights if done else None)
            for y in (0, 1)
        ]
        for _ in range(steps):
            halves = [pool.draw(random, half) for pool in pools]
            columns, sizes, present = (
                np.concatenate(part) for part in zip(*halves, strict=True)
            )
            seen = np.concatenate(
                [evidence[label][halves[label][0]] for label in (0, 1)]
            )
            hidden = random.random(len(columns)) < training.dropout
            columns[hidden], seen[hidden] = UNKNOWN, 0
            inputs = np.zeros((CHANNELS, *present.shape), np.float32)
            inputs[:, present] = lexicon.embed(columns, counts_to_offsets(sizes), seen)
            reading = read(weights, inputs.transpose(2, 0, 1), present.T, trace=True)
            chance = sigmoid(reading.logits)
            explained = chance / (chance + training.doubt * (1 - chance) + 1e-9)
            pull = (chance - explained * np.repeat([False, True], half)) / (2 * half)
            slopes, by_input = compute_gradients(weights, reading, pull)
            ease = float(1 - optimizer.steps / (training.passes * steps))
            optimizer.step(slopes, training.rate * ease)
            change = (
                training.vector_rate * ease * by_input.transpose(1, 2, 0)[:, present]
            )
            lexicon.descend(columns, counts_to_offsets(sizes), change)
    return ToxicityModel(shift, lexicon, weights)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    bound: SampleLimit = SampleLimit(),
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on at most `bound` of the documents labelled 0 or 1. The same rows give the same model.

    See `labelled_sample` for nulls and repeats. If one label is never seen, every text with words
    gets the other; if neither is, none counts as toxic.
    """
    binary = labels.filter(col(label_col).cast("int").isin(0, 1))
    model = train(
        sample_labelled_documents(docs, binary, label_col, id_col, text_col, bound),
        training,
    )
    release_unused_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `toxicity`, from 0 to 1, which depends on all windows of the text and on nothing else.

    Equal texts get equal scores, up to rounding, and null texts and those without words score 0.
    There is no shuffle. All columns are kept, but for one named `toxicity`, and no documents give
    no rows.
    """
    return unnest_columns(
        nest_columns(docs, toxicity=model.score(text_col)), "toxicity"
    )
