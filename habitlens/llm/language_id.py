"""Language identification with a byte-level recurrent network.

Following Kocmi and Bojar (2017), each text is split into consecutive windows and the network
classifies every position. Document probabilities are mean-pooled over all bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.llm import gru
from habitlens.llm.arrays import byte_view, concat_ranges

UNDETERMINED = "und"
WINDOW_BYTES = 64

_EXCERPT_BYTES = 1024
_TRAINING_WINDOWS = 96
_LEARNING_RATE = 0.03
_WINDOWS_PER_BATCH = 512
_SAMPLING_BUCKETS = 2**40


class LanguageModel(NamedTuple):
    """A trained network and the language label for each output class."""

    languages: list[str]
    network: gru.Network


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = 8000,
    hidden_size: int = 8,
    steps: int = 200,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on at most ``sample_rows`` distinct texts, balanced across languages.

    Each text contributes up to 1 KiB, starting at an offset derived from its hash. Rows with no
    language label or no letters are ignored. The model does not depend on row order or
    partitioning. ``hidden_size`` is the state size per direction; increase it and ``steps`` for
    more than a dozen languages.
    """
    sample = _balanced_sample(docs, sample_rows, text_col, lang_col).toArrow()
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = gru.init_network(hidden_size, len(languages), rng)
    if len(languages) > 1:
        batches = _training_batches(sample["excerpt"].combine_chunks(), labels, rng)
        gru.train(network, batches, steps, _LEARNING_RATE)
    return LanguageModel(languages.tolist(), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its pooled probability ``score``, predicted from the full text alone.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    was fitted without labels. Ties are broken alphabetically. All rows are preserved, including
    duplicates, and existing columns with the output names are overwritten. No shuffle is needed,
    and inference runs in fixed-size batches to bound working memory on long texts.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        probs = _pooled_probabilities(model.network, texts)
        valid_mask = has_letter.to_numpy(zero_copy_only=False)
        lang = np.where(
            valid_mask, np.array(model.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        score = np.where(valid_mask, probs.max(axis=1).clip(0, 1), 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(lang), pa.array(score)], ["lang", "score"]
        )

    # Mark the UDF nondeterministic so a filter on its output does not make Spark evaluate it twice.
    prediction = predict.asNondeterministic()(
        F.col(text_col).cast("binary"), _has_letter(text_col)
    )
    result_cols = {
        "lang_pred": F.col("lang_pred.lang"),
        "score": F.col("lang_pred.score"),
    }
    return docs.withColumn("lang_pred", prediction).withColumns(result_cols)


def _has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def _balanced_sample(
    docs: DataFrame, sample_rows: int, text_col: str, lang_col: str
) -> DataFrame:
    """Take a stratified sample by text hash, targeting the same row count for each language."""
    text_bytes = F.col(text_col).cast("binary")
    start = F.pmod(
        F.hash(text_bytes),
        F.greatest(F.length(text_bytes) - _EXCERPT_BYTES + 1, F.lit(1)),
    )
    labelled = docs.filter(F.col(lang_col).isNotNull() & _has_letter(text_col)).select(
        F.col(lang_col).cast("string").alias("lang"),
        (
            F.pmod(F.xxhash64(text_bytes), F.lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
        ).alias("lot"),
        F.substring(text_bytes, start + 1, _EXCERPT_BYTES).alias("excerpt"),
    )
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("lot"))
    lang_sizes = dict(counts.limit(sample_rows + 1).collect())
    if len(lang_sizes) > sample_rows:
        raise ValueError(
            f"{lang_col} has more values than the sample has rows ({sample_rows})"
        )
    fractions = [sample_rows / len(lang_sizes) / size for size in lang_sizes.values()]
    fraction_by_lang = F.map_from_arrays(
        F.lit(list(lang_sizes)).cast("array<string>"),
        F.lit(fractions).cast("array<double>"),
    )
    sampling_key = F.col("lot") / fraction_by_lang[F.col("lang")]
    sampled = labelled.filter(sampling_key < 1).distinct()
    return (
        sampled.orderBy(sampling_key, "lang", "excerpt")
        .limit(sample_rows)
        .select("lang", "excerpt")
    )


def _training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their labels, sampling languages uniformly."""
    data, offsets = byte_view(excerpts)
    weights = 1 / np.bincount(labels)[labels]
    while True:
        indices = rng.choice(len(labels), _TRAINING_WINDOWS, p=weights / weights.sum())
        text_starts = offsets[indices]
        text_ends = offsets[indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_starts + 1, text_ends - WINDOW_BYTES // 2)
        )
        yield _windows(data, starts, text_ends), labels[indices]


def _windows(data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    indices = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        indices < text_ends, data.take(indices, mode="clip"), np.intp(gru.PAD)
    )


def _pooled_probabilities(network: gru.Network, texts: pa.Array) -> np.ndarray:
    data, offsets = byte_view(texts)
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(0, window_counts)
    totals = np.zeros((len(texts), len(network.bias)))
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = _windows(data, starts[batch], offsets[text_indices[batch] + 1])
        window_sums = gru.predict_positions(network, windows).sum(axis=1)
        np.add.at(totals, text_indices[batch], window_sums.T.astype(np.float64))
    return totals / np.maximum(lengths, 1)[:, None]
