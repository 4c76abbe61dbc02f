"""Toxicity classification by comparing compressed sizes under toxic and non-toxic dictionaries.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Every window of a
document is compressed with both, and its *gain* is the number of bytes that the toxic dictionary
saves. Windows whose gain reaches a calibrated threshold are flagged, and a logistic regression
maps the total and density of flagged gain to a probability.

Toxic text consists mostly of ordinary words, so two preprocessing steps make the gain informative:

* Text is encoded before compression as a fixed-width hash for each word and one for its stem. On
  raw bytes, accidental substring matches outweigh the few bytes saved by matching a toxic word.
* Words that are similarly frequent in both classes are removed from the training text, so that
  dictionary space goes to discriminative words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from kith.llm.expressions import or_empty
from kith.llm.frames import unnest_columns, nest_columns, sample_labelled_docs
from kith.llm.workers import prepare_workers

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_STEM_BYTES = 4
_CODES_PER_WORD = 2
_PASSAGE_WINDOWS = 8
_LARGEST_SAMPLE_SHARE = 0.1
_CALIBRATION_FOLDS = 4
_THRESHOLDS = range(1, 13)
# Dictionary training fails on too few samples, so those are concatenated into a raw dictionary.
_MIN_TRAINING_SAMPLES = 100
_RIDGE = 0.05
_SCORE_SCHEMA = "score double, flagged_windows long"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    Training uses at most ``sample_rows`` whole documents and ``sample_bytes`` of text per class.
    Documents larger than a tenth of ``sample_bytes`` are excluded.

    A word is discriminative for a class if it occurs in at least ``min_documents`` of its documents
    and its relative document frequency is at least ``min_lift`` times that in the other class. A
    class with fewer than ``min_words`` such words adds the next best with a lift above 2.
    """

    window_words: int = 16
    dictionary_bytes: int = 65_536
    sample_rows: int = 2_000
    sample_bytes: int = 8 * 2**20
    min_documents: int = 3
    min_lift: float = 20.0
    min_words: int = 64


@dataclass(frozen=True)
class Dictionaries:
    """The two compression dictionaries and the window size they were trained with."""

    ordinary: bytes
    toxic: bytes
    window_words: int


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries, the minimum gain that flags a window, and the regression coefficients."""

    dictionaries: Dictionaries
    threshold: int
    coefficients: tuple[float, ...]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit on a bounded sample of ``doc_id, text`` rows that have a ``doc_id, toxic`` label.

    The threshold and coefficients are calibrated on out-of-fold gains, with the classes weighted
    by their counts among all labels. Null labels are ignored. If the sample lacks either class,
    the model scores every text with the smoothed proportion of toxic labels.
    """
    counts = labels.agg(
        *(F.count_if(F.col("toxic").cast("int") == v) for v in (0, 1))
    ).first()
    prior = (counts[1] + 1) / (sum(counts) + 3)
    texts, is_toxic = _sample_training_texts(docs, labels, settings)
    dictionaries = _train_dictionaries(texts, is_toxic, settings)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(
            dictionaries, 1, (float(np.log(prior / (1 - prior))), 0.0, 0.0, 0.0)
        )

    gains: dict[int, np.ndarray] = {}
    folds = np.arange(len(texts)) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        scorer = _CompressionGainScorer(
            _train_dictionaries(
                [texts[i] for i in train_idx], is_toxic[train_idx], settings
            )
        )
        gains |= {i: scorer.gains(texts[i]) for i in np.flatnonzero(folds == fold)}

    weights = np.where(
        is_toxic, prior / is_toxic.mean(), (1 - prior) / (1 - is_toxic.mean())
    )
    fits = []
    for threshold in _THRESHOLDS:
        features = np.array(
            [_build_features(gains[i], threshold) for i in range(len(texts))]
        )
        fits.append((*_fit_logistic_regression(features, is_toxic, weights), threshold))
    _, coefficients, threshold = min(fits)
    return ToxicityModel(dictionaries, threshold, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``flagged_windows`` columns.

    Scoring uses only ``text``, without truncation, and needs no shuffle. A null or empty text has
    no windows and scores like any text with no flagged windows. Identical texts get equal scores.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf(_SCORE_SCHEMA)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _CompressionGainScorer(model.dictionaries)
        for texts in batches:
            logits = np.empty(len(texts))
            flagged_counts = np.empty(len(texts), np.int64)
            for i, text in enumerate(texts):
                gains = scorer.gains(_encode_words(text.as_py()))
                logits[i] = np.dot(
                    _build_features(gains, model.threshold), model.coefficients
                )
                flagged_counts[i] = np.count_nonzero(gains >= model.threshold)
            yield pa.StructArray.from_arrays(
                [_sigmoid(logits), flagged_counts], ["score", "flagged_windows"]
            )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    nested = nest_columns(
        docs, verdict=score_batches.asNondeterministic()(or_empty("text"))
    )
    scored = nested.selectExpr(
        "row", "verdict.*", "CAST(verdict.score >= 0.5 AS int) AS predicted"
    )
    return unnest_columns(scored, "score", "predicted", "flagged_windows")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop rows that :func:`score_toxicity` predicts to be toxic, preserving the input columns."""
    scored = score_toxicity(nest_columns(docs, text=F.col("text")), model)
    return unnest_columns(scored.filter("predicted = 0"))


def _encode_words(text: str) -> np.ndarray:
    """Encode each word as two 64-bit codes: the hash of its stem, then of the whole word."""
    words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    codes = [
        xxh3_64_digest(word[:_STEM_BYTES], 1) + xxh3_64_digest(word) for word in words
    ]
    return np.frombuffer(b"".join(codes), np.uint64)


def _split_windows(codes: np.ndarray, window_words: int) -> list[bytes]:
    stream = codes.tobytes()
    width = window_words * _CODES_PER_WORD * codes.itemsize
    return [stream[start : start + width] for start in range(0, len(stream), width)]


class _CompressionGainScorer:
    """Computes the gain of each window by compressing it with both dictionaries."""

    # A block that shrinks by only a few bytes is stored raw, which would hide a single match.
    # Prefixing zeros ensures that every block is stored compressed.
    _LEAD_IN = bytes(32)
    # Pad the end, because the compressor does not search the last bytes of its input for matches.
    _LEAD_OUT = bytes(range(1, 10))

    def __init__(self, dictionaries: Dictionaries):
        self._window_words = dictionaries.window_words
        self._ordinary, self._toxic = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    content, zstandard.DICT_TYPE_RAWCONTENT
                )
            ).compress
            for content in (dictionaries.ordinary, dictionaries.toxic)
        )

    def gains(self, codes: np.ndarray) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one."""
        padded = (
            self._LEAD_IN + w + self._LEAD_OUT
            for w in _split_windows(codes, self._window_words)
        )
        return np.array(
            [len(self._ordinary(w)) - len(self._toxic(w)) for w in padded], np.int64
        )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the encoded sample texts, non-toxic first, and a boolean mask of the toxic ones."""
    class_window = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"))
    sample = sample_labelled_docs(
        docs, labels, "toxic", settings.sample_rows, per_class=True
    )
    sample = sample.filter(
        F.octet_length("text") <= _LARGEST_SAMPLE_SHARE * settings.sample_bytes
    )
    sample = sample.withColumn(
        "bytes", F.sum(F.octet_length("text")).over(class_window)
    )
    rows = sample.filter(F.col("bytes") <= settings.sample_bytes).collect()

    # Near-duplicates would make all their words look discriminative. They usually share their
    # minimum trigram hash, so deduplicate on that within each class.
    deduplicated: dict[tuple[int, int], np.ndarray] = {}
    for row in sorted(rows, key=lambda row: (row.label, row.doc_id)):
        codes = _encode_words(row.text)
        words = codes[1::_CODES_PER_WORD]
        trigrams = words[:-2] * 5 + words[1:-1] * 3 + words[2:]
        deduplicated.setdefault(
            (row.label, int(trigrams.min() if len(trigrams) else words.sum())), codes
        )
    return list(deduplicated.values()), np.array(
        [label == 1 for label, _ in deduplicated], bool
    )


def _train_dictionaries(
    texts: Sequence[np.ndarray], is_toxic: np.ndarray, settings: ToxicitySettings
) -> Dictionaries:
    class_texts = [
        [texts[i] for i in np.flatnonzero(is_toxic == value)] for value in (False, True)
    ]
    class_codes = (
        np.concatenate([np.empty(0, np.uint64), *map(np.unique, docs)])
        for docs in class_texts
    )
    doc_freqs = [np.unique(codes, return_counts=True) for codes in class_codes]
    dictionaries = []
    for label, other_label in ((0, 1), (1, 0)):
        (codes, counts), (other_codes, other_counts) = (
            doc_freqs[label],
            doc_freqs[other_label],
        )
        codes, counts = (
            codes[counts >= settings.min_documents],
            counts[counts >= settings.min_documents],
        )
        baseline_counts = np.full(len(codes), 0.5)
        _, code_idx, other_idx = np.intersect1d(
            codes, other_codes, True, return_indices=True
        )
        baseline_counts[code_idx] += other_counts[other_idx]
        lift = (
            counts
            * len(class_texts[other_label])
            / (baseline_counts * len(class_texts[label]))
        )
        top_k = max(settings.min_words, np.count_nonzero(lift >= settings.min_lift))
        vocabulary = np.sort(
            codes[np.argsort(-lift, kind="stable")[: min(top_k, np.sum(lift > 2))]]
        )
        dictionaries.append(_train_dictionary(class_texts[label], vocabulary, settings))
    return Dictionaries(*dictionaries, settings.window_words)


def _train_dictionary(
    texts: Sequence[np.ndarray], vocabulary: np.ndarray, settings: ToxicitySettings
) -> bytes:
    """Train a dictionary on texts filtered to the codes in ``vocabulary``, which must be sorted."""
    if not len(vocabulary):
        return b""
    filtered = (
        text[vocabulary.take(vocabulary.searchsorted(text), mode="clip") == text]
        for text in texts
    )
    samples = [
        window
        for text in filtered
        for window in _split_windows(text, settings.window_words)
    ]
    if len(samples) < _MIN_TRAINING_SAMPLES:
        return b"".join(samples)
    return zstandard.train_dictionary(
        settings.dictionary_bytes, samples, k=64, d=8
    ).as_bytes()


def _build_features(gains: np.ndarray, threshold: int) -> tuple[float, ...]:
    """Return an intercept term and the log-scaled total, mean and peak-passage flagged gain."""
    flagged_gains = np.where(gains >= threshold, gains, 0)
    total = flagged_gains.sum()
    if not total:
        return (1.0, 0.0, 0.0, 0.0)
    max_passage_gain = np.convolve(flagged_gains, np.ones(_PASSAGE_WINDOWS)).max()
    return (
        1.0,
        np.log1p(total),
        np.log1p(total / len(gains)),
        np.log1p(max_passage_gain),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression by damped Newton steps; return the loss and coefficients."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(60):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - is_toxic)) + _RIDGE * coefficients
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        coefficients -= 0.5 * np.linalg.solve(
            hessian + _RIDGE * np.eye(len(gradient)), gradient
        )
    loss = weights @ np.logaddexp(
        0, np.where(is_toxic, -1, 1) * (features @ coefficients)
    )
    return float(loss), tuple(coefficients.tolist())
