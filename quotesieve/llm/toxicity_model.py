"""Feature extraction, inference and training for the toxicity model.

The recurrent network's input for a word is its embedding concatenated with the sum of its character n-gram embeddings,
so unseen forms of a known stem still contribute. A text's score is the maximum over its sliding windows.
"""

from collections.abc import Iterator
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotesieve.llm.recurrent import (
    Adam,
    Weights,
    backward,
    forward,
    init_weights,
    sigmoid,
)
from quotesieve.llm.words import (
    Words,
    lengths_to_bounds,
    from_binary,
    segment_ids,
    ranges,
    split_words,
)

_GRAM_LENGTHS = (4, 6)
_WINDOWS_PER_BATCH = 512


class Settings(NamedTuple):
    """Architecture and training hyperparameters.

    The vocabulary consists of the top ``common_words`` words by document frequency, plus the words and n-grams that
    are overrepresented in toxic texts with a likelihood-ratio statistic of at least ``min_evidence``. Other features
    are excluded to avoid overfitting.
    """

    window: int = 32
    stride: int = 24
    embedding_size: int = 8
    hidden_size: int = 8
    common_words: int = 200
    min_evidence: float = 14.0
    steps: int = 300
    texts_per_step: int = 32
    rate: float = 0.02
    embedding_rate: float = 1.0
    seed: int = 0


class _EmbeddingIndex(NamedTuple):
    """Embedding table row indices for each distinct word in a batch of texts, plus a final padding entry."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_bounds: np.ndarray


class ToxicityModel(NamedTuple):
    """Recurrent toxicity classifier. The last row of ``word_table`` is for out-of-vocabulary words and stays zero."""

    settings: Settings
    known_words: pa.Array
    known_grams: pa.Array
    word_table: np.ndarray
    gram_table: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's maximum window ``score``, that window's word offset, and the number of windows."""
        words = _split_normalized_words(texts)
        vectors = self._vectors(
            self._spell(words.vocabulary), np.arange(len(words.vocabulary) + 1)
        )
        starts, ends, bounds = _build_windows(words, self.settings)
        logits = np.concatenate(
            [
                self._logits(vectors, ids)
                for ids in _iter_window_batches(words, starts, ends, self.settings)
            ]
        )
        top_windows = _segment_argmax(logits, bounds)
        return {
            "score": np.where(
                words.counts() > 0, sigmoid(logits[top_windows].astype(float)), 0.0
            ),
            "worst_window_start": starts[top_windows] - words.bounds[:-1],
            "n_windows": np.diff(bounds),
        }

    def _logits(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return forward(self.weights, vectors.take(ids, axis=0)).logits

    def _spell(self, vocabulary: pa.Array) -> _EmbeddingIndex:
        oov_row = len(self.known_words)
        word_rows = (
            pc.index_in(vocabulary, value_set=self.known_words)
            .fill_null(oov_row)
            .to_numpy()
        )
        word_ids, rows = [], []
        for ngrams, ngram_word_ids in _extract_ngrams(vocabulary):
            matches = pc.index_in(ngrams, value_set=self.known_grams)
            word_ids.append(ngram_word_ids[np.asarray(matches.is_valid())])
            rows.append(matches.drop_null().to_numpy())
        word_ids = np.concatenate(word_ids)
        rows = np.concatenate(rows)
        bounds = lengths_to_bounds(np.bincount(word_ids, minlength=len(vocabulary) + 1))
        return _EmbeddingIndex(
            np.append(word_rows, oov_row),
            rows[np.argsort(word_ids, kind="stable")],
            bounds,
        )

    def _vectors(
        self, embedding_index: _EmbeddingIndex, word_ids: np.ndarray
    ) -> np.ndarray:
        word_positions, ngram_rows = _lookup_ngram_rows(embedding_index, word_ids)
        ngram_sums = _row_sums(
            word_positions, self.gram_table[ngram_rows], len(word_ids)
        )
        return np.hstack(
            [self.word_table[embedding_index.word_rows[word_ids]], ngram_sums]
        )


def fit_model(
    texts: pa.Array, labels: np.ndarray, settings: Settings = Settings()
) -> ToxicityModel:
    """Train on whole texts labelled 1 or 0. If either class is missing, the model scores every text near 0.

    Labels are document-level and do not locate the toxic span. Each step therefore scores all windows of a
    class-balanced mini-batch and backpropagates through the highest-scoring window of each text.
    """
    rng = np.random.default_rng(settings.seed)
    words = _split_normalized_words(texts)
    model = _init_model(words, labels, settings, rng)
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, indices_by_label)):
        model.weights["output"][:], model.weights["output_bias"][:] = 0, -20
        return model

    embedding_index = model._spell(words.vocabulary)
    optimiser = Adam(model.weights)
    starts, ends, bounds = _build_windows(words, settings)
    for step in range(settings.steps):
        batch = np.concatenate(
            [
                rng.choice(indices, settings.texts_per_step // 2)
                for indices in indices_by_label
            ]
        )
        n_windows = np.diff(bounds)[batch]
        windows = ranges(bounds[batch], n_windows)
        ids = np.hstack(
            list(_iter_window_batches(words, starts[windows], ends[windows], settings))
        )
        unique_ids, ids = np.unique(ids, return_inverse=True)
        vectors = model._vectors(embedding_index, unique_ids)
        chunks = np.array_split(ids, len(windows) // _WINDOWS_PER_BATCH + 1, axis=1)
        logits = np.concatenate([model._logits(vectors, chunk) for chunk in chunks])
        ids = ids[:, _segment_argmax(logits, lengths_to_bounds(n_windows))]

        trace = forward(model.weights, vectors[ids], keep_steps=True)
        d_logits = (sigmoid(trace.logits) - labels[batch]).astype(np.float32) / len(
            batch
        )
        gradients, d_inputs = backward(model.weights, trace, d_logits)
        decay = 1 - step / settings.steps
        optimiser.step(gradients, settings.rate * decay)
        _update_embeddings(
            model,
            embedding_index,
            unique_ids[ids].ravel(),
            -settings.embedding_rate * decay * d_inputs,
        )
    return model


def _init_model(
    words: Words, labels: np.ndarray, settings: Settings, rng: np.random.Generator
) -> ToxicityModel:
    """Select the word and n-gram vocabularies and initialise their embeddings from toxic-to-clean log ratios."""
    vocab_size = len(words.vocabulary)
    doc_freqs = np.zeros((2, vocab_size))
    for label, ids in zip(labels, np.split(words.ids, words.bounds[1:-1])):
        doc_freqs[label, ids] += 1
    class_totals = np.maximum(doc_freqs.sum(axis=1, keepdims=True), 1)

    word_log_ratios = _toxic_log_ratios(doc_freqs, class_totals, settings.min_evidence)
    common_ids = np.argsort(-doc_freqs.sum(axis=0), kind="stable")[
        : settings.common_words
    ]
    selected_ids = np.union1d(np.flatnonzero(word_log_ratios), common_ids)

    selected_ngrams, ngram_log_ratios = [], []
    for ngrams, word_ids in _extract_ngrams(words.vocabulary):
        encoded = pa.array(ngrams).dictionary_encode()
        ngram_counts = [
            np.bincount(encoded.indices.to_numpy(), counts[word_ids])
            for counts in doc_freqs
        ]
        log_ratios = _toxic_log_ratios(
            np.array(ngram_counts), class_totals, settings.min_evidence
        )
        selected_ngrams.append(encoded.dictionary.filter(log_ratios > 0))
        ngram_log_ratios.append(log_ratios[log_ratios > 0])

    def init_embeddings(log_ratios: np.ndarray) -> np.ndarray:
        return np.pad(
            log_ratios[:, None], [(0, 0), (0, settings.embedding_size - 1)]
        ).astype(np.float32)

    return ToxicityModel(
        settings,
        words.vocabulary.take(selected_ids),
        pa.concat_arrays(selected_ngrams),
        init_embeddings(np.append(word_log_ratios[selected_ids], 0) / 4),
        init_embeddings(np.concatenate(ngram_log_ratios) / 16),
        init_weights(2 * settings.embedding_size, settings.hidden_size, rng),
    )


def _toxic_log_ratios(
    counts: np.ndarray, class_totals: np.ndarray, min_evidence: float
) -> np.ndarray:
    """Return the smoothed toxic-to-clean log frequency ratio where it is positive and significant, otherwise 0."""
    class_proportions = class_totals / class_totals.sum()
    expected = np.maximum(counts.sum(axis=0), 1) * class_proportions
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    log_clean, log_toxic = np.log(counts / class_proportions + 4)
    return np.where(
        g_statistic >= min_evidence, np.maximum(log_toxic - log_clean, 0), 0
    )


def _update_embeddings(
    model: ToxicityModel,
    embedding_index: _EmbeddingIndex,
    word_ids: np.ndarray,
    deltas: np.ndarray,
) -> None:
    word_deltas, ngram_deltas = np.hsplit(deltas.reshape(len(word_ids), -1), 2)
    word_positions, ngram_rows = _lookup_ngram_rows(embedding_index, word_ids)
    model.word_table[:-1] += _row_sums(
        embedding_index.word_rows[word_ids], word_deltas, len(model.word_table)
    )[:-1]
    model.gram_table[:] += _row_sums(
        ngram_rows, ngram_deltas[word_positions], len(model.gram_table)
    )


def _split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, stripping leading and trailing punctuation."""
    words = split_words(texts)
    normalized = pc.ascii_trim(
        pc.utf8_lower(words.vocabulary), punctuation
    ).dictionary_encode()
    return Words(
        normalized.dictionary, normalized.indices.to_numpy()[words.ids], words.bounds
    )


def _extract_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the space-padded words' byte n-grams, packed as integers, and their word ids."""
    space, separator = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
    data, bounds = from_binary(
        pc.binary_join_element_wise(space, vocabulary, space, separator), np.uint8
    )
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    for length in _GRAM_LENGTHS:
        counts = np.maximum(np.diff(bounds) - length + 1, 0)
        yield uint64_view[ranges(bounds[:-1], counts)] & (
            (1 << 8 * length) - 1
        ), segment_ids(lengths_to_bounds(counts))


def _lookup_ngram_rows(
    embedding_index: _EmbeddingIndex, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position in ``word_ids`` and the embedding row for each in-vocabulary n-gram of the words."""
    starts = embedding_index.gram_bounds[word_ids]
    counts = embedding_index.gram_bounds[word_ids + 1] - starts
    return (
        segment_ids(lengths_to_bounds(counts)),
        embedding_index.gram_rows[ranges(starts, counts)],
    )


def _row_sums(rows: np.ndarray, vectors: np.ndarray, n_rows: int) -> np.ndarray:
    return np.stack(
        [np.bincount(rows, column, n_rows) for column in vectors.T], axis=1
    ).astype(np.float32)


def _build_windows(
    words: Words, settings: Settings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start, the end of its text, and the bounds that group the windows by text.

    Starts and ends are offsets into ``words.ids``. Every text has at least one window.
    """
    bounds = lengths_to_bounds(
        -(-np.maximum(words.counts() - settings.window, 0) // settings.stride) + 1
    )
    text_ids = segment_ids(bounds)
    starts = words.bounds[text_ids] + settings.stride * (
        np.arange(len(text_ids)) - bounds[text_ids]
    )
    return starts, words.bounds[text_ids + 1], bounds


def _iter_window_batches(
    words: Words, starts: np.ndarray, ends: np.ndarray, settings: Settings
) -> Iterator[np.ndarray]:
    """Yield batches of word ids with one window per column, padding windows that extend past the end of their text."""
    ids = words.ids if len(words.ids) else np.zeros(1, np.int32)
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        positions = starts[batch] + np.arange(settings.window)[:, None]
        yield np.where(
            positions < ends[batch],
            ids.take(positions, mode="clip"),
            len(words.vocabulary),
        )


def _segment_argmax(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of each segment's first maximum. Segments must be non-empty."""
    return np.lexsort([-values, segment_ids(bounds)])[bounds[:-1]]
