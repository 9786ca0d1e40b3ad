"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's emission score for a language is the sum of its feature weights: character n-grams,
prefixes, suffixes, word identity and word list membership. Learned transition weights link adjacent
words, and forward-backward computes per-word marginals. A text may switch language at any word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from factorloom.llm.arrays import concat_ranges, mix64, find_runs, word_hashes
from factorloom.llm.documents import SLICE_BYTES, with_computed_columns

UNDETERMINED = "und"

_FEATURE_BITS = 18
_AFFIX_LETTERS = 4
# Minimum occurrences in a language's sample for a word to be included in its word list.
_MIN_WORD_COUNT = 3
# Message-passing sweeps start this many words apart in a chain, so they can be vectorized.
_SWEEP_WORDS = 128

# Segments sampled per training step, maximum words per segment, and words per training chain.
_STRETCHES = 160
_STRETCH_WORDS = 40
_TRAINING_CHAIN_WORDS = 32
_LEARNING_RATE = 0.15


class _Words(NamedTuple):
    """Tokenized words, stored as ranges in an array of lowercase code points."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    @classmethod
    def find(
        cls, text: str, boundaries: Sequence[int], letter_table: np.ndarray
    ) -> _Words:
        points = letter_table[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        starts, ends = find_runs(points > 0, boundaries)
        return cls(
            points,
            starts,
            ends - starts,
            word_hashes(points[points > 0], ends - starts),
        )

    def take(self, indices: np.ndarray) -> _Words:
        return _Words(
            self.points,
            self.starts[indices],
            self.lengths[indices],
            self.hashes[indices],
        )


class _Features(NamedTuple):
    """Row indices into the weight table for character-level and word-level features."""

    by_letter: list[np.ndarray]
    by_word: list[np.ndarray]
    lengths: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores with shape ``(n_languages, n_words)``."""
        char_scores = sum(weights.take(rows, axis=0) for rows in self.by_letter)
        word_scores = sum(weights.take(rows, axis=0) for rows in self.by_word)
        return (
            word_scores
            + np.add.reduceat(char_scores, np.cumsum(self.lengths) - self.lengths)
        ).T

    def gradient(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active weight table rows and their gradients (summed per-word errors)."""
        word_ids = np.arange(len(self.lengths))
        feature_word_ids = [np.repeat(word_ids, self.lengths)] * len(self.by_letter)
        feature_word_ids = np.concatenate(
            feature_word_ids + [word_ids] * len(self.by_word)
        )
        rows, inverse = np.unique(
            np.concatenate(self.by_letter + self.by_word), return_inverse=True
        )
        return rows, np.column_stack(
            [np.bincount(inverse, error[feature_word_ids]) for error in errors]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. Its size depends on the languages and training sample, not the corpus size."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    alphabet: np.ndarray
    listed_words: np.ndarray
    listed_in: np.ndarray

    def features(self, words: _Words) -> _Features:
        """Hash each word's n-grams, affixes, identity and word list membership to weight rows."""
        lengths = words.lengths
        first_idx = np.cumsum(lengths) - lengths
        last_idx = np.cumsum(lengths) - 1
        chars = words.points[
            np.repeat(words.starts, lengths) + concat_ranges(lengths)
        ].astype(np.uint64)
        prev_chars = np.roll(chars, 1)
        next_chars = np.roll(chars, -1)
        prev_chars[first_idx], next_chars[last_idx] = 0, 0
        bigrams = chars << 21 | next_chars
        ngrams = [chars, bigrams, prev_chars << 42 | bigrams]

        affixes = []
        for start, step in ((first_idx, 1), (last_idx, -1)):
            affix = chars[start]
            for i in range(1, _AFFIX_LETTERS):
                affix = mix64(affix) + chars.take(start + step * i, mode="clip") * (
                    i < lengths
                )
                affixes.append(affix)
        slots = self.listed_words.searchsorted(words.hashes, "right") - 1
        membership_codes = self.listed_in[slots] * (
            self.listed_words[slots] == words.hashes
        )

        feature_groups = [*ngrams, *affixes, words.hashes, membership_codes]
        salts = mix64(np.arange(1, len(feature_groups) + 1, dtype=np.uint64)) | 1
        shift = 64 - _FEATURE_BITS
        rows = [
            ((group + 1) * salt >> shift).view(np.int64)
            for group, salt in zip(feature_groups, salts)
        ]
        return _Features(rows[: len(ngrams)], rows[len(ngrams) :], lengths)


def fit_language_model(
    labelled_df: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    rows_per_language: int = 500,
    excerpt_chars: int = 2000,
    max_languages: int = 64,
    steps: int = 120,
) -> LanguageModel:
    """Fit the CRF on a bounded sample of texts, each labelled with one language.

    Samples about ``rows_per_language`` texts per language by hash. Long texts contribute an excerpt
    of ``excerpt_chars`` characters from a hash-derived offset. Segments in different languages are
    concatenated into code-switched chains, and AdaGrad maximizes their conditional likelihood. Rows
    with a null label or no letters are ignored. Raises ``ValueError`` if there are more than
    ``max_languages`` distinct labels.
    """
    df = labelled_df.select(col(lang_col).cast("string"), col(text_col).cast("string"))
    df = df.toDF("lang", "text").filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    sample = _sample_excerpts(df, rows_per_language, excerpt_chars, max_languages)
    return _train(sample, steps * max(1, len(sample) // 4))


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Label each word and assign each text the language with the highest total word probability.

    Adds ``lang_pred``, ``score`` (the expected fraction of words in that language), ``n_words``,
    ``n_foreign`` (words whose first letter is not in the model's alphabet, so their labels are
    unreliable) and ``lang_spans`` (character ranges of consecutive words with the same label).

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Long texts are processed in full, as one chain per million characters to bound
    task memory. Ties are broken by language name. Each row's result depends only on its text. Other
    columns are preserved unless an output column overwrites them. Empty input yields empty output.
    """

    def compute(inputs):
        letter_table = _letter_table()
        for (texts,) in inputs:
            yield _predict_languages(
                [t.decode(errors="replace") for t in texts.to_pylist()],
                model,
                letter_table,
            )

    spans_type = "array<struct<start: long, end: long, lang: string>>"
    output_ddl = f"lang_pred string, score double, n_words long, n_foreign long, lang_spans {spans_type}"
    return with_computed_columns(docs_df, output_ddl, compute, text_col)


def forward_backward(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts.

    ``scores`` has shape ``(n_labels, n_words)``, and ``starts`` holds the start index of each
    chain. The result is exact, up to floating-point rounding, for chains of any length.
    """
    lengths = np.diff(starts, append=scores.shape[1])
    emissions = np.exp(np.maximum(scores - scores.max(axis=0), -50), order="C")
    exp_transitions = np.exp(transitions - transitions.max())
    forward = _compute_forward_messages(emissions, lengths, exp_transitions)
    reverse_messages = _compute_forward_messages(
        emissions[:, ::-1].copy(), lengths[::-1], exp_transitions.T
    )[:, ::-1]
    reverse_messages = np.roll(reverse_messages, -1, axis=1)
    backward = exp_transitions @ reverse_messages
    last_idx = starts + lengths - 1
    reverse_messages[:, last_idx], backward[:, last_idx] = 0, 1

    joint = forward * backward
    totals = joint.sum(axis=0)
    return joint / totals, forward @ (reverse_messages / totals).T * exp_transitions


def _compute_forward_messages(
    emissions: np.ndarray, lengths: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Compute each word's label probabilities, conditioned on its chain up to that word.

    A sweep that starts mid-chain has no context from earlier words. The preceding sweep overwrites
    its messages until the two converge, which usually takes only a few words.
    """
    positions = concat_ranges(lengths)
    has_next = np.append(positions[1:] > 0, False)
    tolerance = 16 * np.finfo(emissions.dtype).eps
    messages, prior = np.zeros_like(emissions), 1
    cursors = np.flatnonzero(positions % _SWEEP_WORDS == 0)
    while len(cursors):
        updated = prior * emissions.take(cursors, axis=1)
        updated /= updated.sum(axis=0)
        changed = (
            np.abs(updated - messages.take(cursors, axis=1)) > tolerance * updated
        ).any(axis=0)
        messages[:, cursors] = updated
        active = np.flatnonzero(changed & has_next[cursors])
        cursors = cursors[active] + 1
        prior = exp_transitions.T @ updated.take(active, axis=1)
    return messages


def _sample_excerpts(
    df: DataFrame, rows_per_language: int, excerpt_chars: int, max_languages: int
) -> dict[str, str]:
    """Sample excerpts and concatenate them per language. Duplicate texts count once."""
    df = df.withColumn("hash", shiftrightunsigned(xxhash64("text"), 1))
    counts = (
        df.groupBy("lang").agg(approx_count_distinct("hash")).take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; raise max_languages"
        )
    if not counts:
        return {}
    fractions = create_map(
        *(lit(x) for lang, n in counts for x in (lang, rows_per_language / max(n, 1)))
    )
    start = 1 + col("hash") % greatest(length("text") - excerpt_chars + 1, lit(1))
    excerpt = make_valid_utf8(substring("text", start.cast("int"), lit(excerpt_chars)))
    sampled = (
        df.withColumn("draw", col("hash") / float(1 << 63) / fractions[col("lang")])
        .filter("draw < 1")
        .select("draw", "lang", excerpt.alias("text"))
        .distinct()
        .orderBy("draw", "lang", "text")
        .take(2 * rows_per_language * len(counts))
    )
    languages = sorted({row.lang for row in sampled})
    return {
        lang: " ".join(row.text for row in sampled if row.lang == lang)
        for lang in languages
    }


def _train(sample: Mapping[str, str], steps: int) -> LanguageModel:
    sample = {
        lang: text for lang, text in sample.items() if any(map(str.isalpha, text))
    }
    n_labels = len(sample)
    char_offsets = np.cumsum([0, *map(len, sample.values())])
    words = _Words.find("".join(sample.values()), char_offsets, _letter_table())
    word_offsets = words.starts.searchsorted(char_offsets)
    weights = np.zeros((1 << _FEATURE_BITS, n_labels), np.float32)
    transitions = np.zeros((n_labels, n_labels), np.float32)
    alphabet = np.unique(words.points[words.points > 0])
    word_lists = _build_word_lists(words.hashes, word_offsets)
    model = LanguageModel(tuple(sample), weights, transitions, alphabet, *word_lists)

    rng = np.random.default_rng(0)
    weight_grad_sq = np.ones_like(weights)
    transition_grad_sq = np.ones_like(transitions)
    for _ in range(steps if n_labels > 1 else 0):
        lengths = rng.integers(1, _STRETCH_WORDS + 1, _STRETCHES)
        labels = np.repeat(rng.integers(n_labels, size=_STRETCHES), lengths)
        offsets = np.repeat(
            rng.integers(1 << 31, size=_STRETCHES), lengths
        ) + concat_ranges(lengths)
        features = model.features(
            words.take(word_offsets[labels] + offsets % np.diff(word_offsets)[labels])
        )
        chain_starts = np.arange(0, len(labels), _TRAINING_CHAIN_WORDS)
        marginals, expected_counts = forward_backward(
            features.scores(weights), chain_starts, transitions
        )

        rows, grad = features.gradient(
            (labels == np.arange(n_labels)[:, None]) - marginals
        )
        weight_grad_sq[rows] += grad**2
        weights[rows] += _LEARNING_RATE * grad / np.sqrt(weight_grad_sq[rows])
        observed_transitions = np.delete(
            np.roll(labels, 1) * n_labels + labels, chain_starts
        )
        grad = (
            np.bincount(observed_transitions, minlength=n_labels * n_labels).reshape(
                n_labels, n_labels
            )
            - expected_counts
        )
        transition_grad_sq += grad**2
        transitions += 4 * _LEARNING_RATE * grad / np.sqrt(transition_grad_sq)
    return model


def _build_word_lists(
    hashes: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of frequent words and a code for each word's set of languages."""
    codes = {0: 0}
    for language, (start, end) in enumerate(pairwise(word_offsets)):
        words, counts = np.unique(hashes[start:end], return_counts=True)
        for word in words[counts >= _MIN_WORD_COUNT].tolist():
            codes[word] = hash((codes.get(word, 0), language)) % (1 << 63)
    return tuple(np.array(column, np.uint64) for column in zip(*sorted(codes.items())))


def _predict_languages(
    texts: list[str], model: LanguageModel, letter_table: np.ndarray
) -> list[Sequence]:
    """Compute the :func:`identify_languages` output columns for a batch of texts."""
    joined = "".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    languages = model.languages or (UNDETERMINED,)
    prob_sums, n_words = np.zeros((len(languages), len(texts))), np.zeros(
        len(texts), np.int64
    )
    n_foreign = np.zeros_like(n_words)
    spans = [[] for _ in texts]
    for start, end in _iter_chunk_ranges(joined, offsets):
        boundaries = (offsets - start).clip(0, end - start)
        words = _Words.find(joined[start:end], boundaries, letter_table)
        counts = np.diff(words.starts.searchsorted(boundaries))
        n_words += counts
        if not (model.languages and counts.any()):
            continue
        rows, positions = np.repeat(np.arange(len(texts)), counts), concat_ranges(
            counts
        )
        is_foreign = ~np.isin(words.points[words.starts], model.alphabet, kind="table")
        n_foreign += np.bincount(rows[is_foreign], minlength=len(texts))
        _, unique_idx, inverse = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        scores = (
            model.features(words.take(unique_idx))
            .scores(model.weights)
            .take(inverse, axis=1)
        )
        marginals, _ = forward_backward(
            scores, np.flatnonzero(positions == 0), model.transitions
        )
        prob_sums += [np.bincount(rows, probs, len(texts)) for probs in marginals]

        labels = marginals.argmax(axis=0)
        word_starts = start + words.starts - offsets[rows]
        run_starts = np.flatnonzero(
            (positions == 0) | (labels != np.roll(labels, 1))
        ).tolist()
        for run_start, run_end in pairwise([*run_starts, len(rows)]):
            doc_spans = spans[rows[run_start]]
            lang = languages[labels[run_start]]
            span_start = (
                doc_spans.pop()[0]
                if doc_spans and doc_spans[-1][2] == lang
                else int(word_starts[run_start])
            )
            doc_spans.append(
                (
                    span_start,
                    int(word_starts[run_end - 1] + words.lengths[run_end - 1]),
                    lang,
                )
            )

    predictions = [
        languages[i] if n else UNDETERMINED
        for i, n in zip(prob_sums.argmax(axis=0), n_words)
    ]
    word_fractions = (
        (prob_sums.max(axis=0) / np.maximum(n_words, 1)).clip(0, 1).round(5)
    )
    return [predictions, word_fractions, n_words, n_foreign, spans]


def _iter_chunk_ranges(joined: str, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield chunk ranges of ``joined``, splitting very long texts at word boundaries.

    Split points are relative to each text, so they do not depend on its position in the batch.
    """
    split_points = [0]
    for row in np.flatnonzero(np.diff(offsets) > SLICE_BYTES):
        for pos in range(offsets[row] + SLICE_BYTES, offsets[row + 1], SLICE_BYTES):
            split_points.append(
                next(
                    (i for i in range(pos, pos - 1000, -1) if not joined[i].isalpha()),
                    pos,
                )
            )
    return pairwise([*split_points, len(joined)])


def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = points.view("<U1")
    is_letter = np.strings.isalpha(characters)
    is_upper = np.strings.isupper(characters)
    points[is_upper] = [
        ord(letter.lower()[0]) for letter in characters[is_upper].tolist()
    ]
    return points * is_letter
