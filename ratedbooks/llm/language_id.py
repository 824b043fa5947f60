"""Language identification by sparse multinomial logistic regression on character n-grams.

The features are TF-IDF weights of hashed 1- to 3-grams of the whole lower-cased text. The model is
trained by FTRL-Proximal with an elastic-net penalty (McMahan et al., "Ad click prediction: a view
from the trenches", 2013), and its probabilities are calibrated by temperature scaling on a holdout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    lit,
    map_from_arrays,
    nullif,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ratedbooks.llm.arrays import RaggedArray, find_run_starts
from ratedbooks.llm.columns import wrap_in_struct, text_or_empty
from ratedbooks.llm.words import chunk_slices
from ratedbooks.sources.scratch import materialize, scratch_scope

UNDETERMINED_LANGUAGE = "und"

FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 3

# The model has a weight per feature and language, and is sent to every executor.
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_NUM_FEATURES = 1 << FEATURE_BITS
_BATCH_BYTES = 128 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    At most ``max_rows`` labelled texts are sampled, with an equal quota per language; one in
    ``calibrate_every`` is held out for calibration. Tasks of ``rows_per_task`` rows run FTRL in
    parallel, and their updates are averaged after each epoch.
    """

    max_rows: int = 16_000
    calibrate_every: int = 6
    rows_per_task: int = 2_000
    epochs: int = 3
    learning_rate: float = 0.2
    smoothing: float = 0.2
    l1: float = 0.1
    l2: float = 0.1


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier; ``weights`` has a row per feature and a column per language.

    ``bias`` restores the class priors of the labelled data, which balanced sampling removes.
    """

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    bias: np.ndarray | float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return calibrated logits, with a row per text and a column per language."""
        rows = [
            values @ self.weights.take(indices, 0)
            for indices, values in _compute_tfidf_vectors(texts, self.idf)
        ]
        raw_logits = np.array(rows, float).reshape(len(texts), len(self.languages))
        return raw_logits / self.temperature + self.bias


@scratch_scope()
def fit_classifier(
    labelled: DataFrame, training: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Document frequencies are computed over all valid rows; the weights are fitted on a bounded,
    deduplicated sample. If there are no valid rows, the returned model has no languages.
    """
    valid_df = labelled.select(
        text_or_empty().alias("text"), col("lang").cast("string")
    )
    valid_df = valid_df.where(col("lang").isNotNull() & col("text").rlike(_LETTER))
    lang_counts = dict(
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} labels")
    if not lang_counts:
        return Classifier(
            [], np.ones(_NUM_FEATURES, np.float32), np.zeros((_NUM_FEATURES, 0))
        )

    languages = sorted(lang_counts)
    idf = _compute_idf(valid_df)
    quota = max(1, training.max_rows // len(lang_counts))
    sample_df = materialize(_sample_per_language(valid_df, lang_counts, quota))
    is_holdout = col("place") % training.calibrate_every == 0
    weights = _fit_weights(sample_df.where(~is_holdout), languages, idf, training)
    model = Classifier(languages, idf, weights)
    bias = np.log([max(1, lang_counts[language] / quota) for language in languages])
    temperature = _fit_temperature(sample_df.where(is_holdout), model, bias)
    return replace(model, temperature=temperature, bias=bias)


def identify_languages(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, using only its full text.

    Existing columns with those names are replaced. A text that is null or has no letters gets
    ``und`` with score 0, as does every text if the model has no languages. Ties are broken
    alphabetically by language.
    """
    predictions_df = wrap_in_struct(
        docs.drop("lang_pred", "score"), guess=_predict_language(model)
    )
    return predictions_df.select("row.*", "guess.*")


def filter_by_language_score(
    docs: DataFrame, model: Classifier, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for a known language.

    A model with no languages cannot score anything, so it only drops texts with no letters.
    """
    if not model.languages:
        return docs.where(text_or_empty().rlike(_LETTER))
    return docs.where(nullif(_predict_language(model)["score"], lit(0.0)) >= min_score)


def _predict_language(model: Classifier) -> Column:
    labels = np.array([UNDETERMINED_LANGUAGE, *model.languages])

    def predict(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), len(labels)))
        probs[:, 1:] = _softmax(model.logits(texts))
        return pa.StructArray.from_arrays(
            [
                pa.array(labels[probs.argmax(axis=1)], pa.string()),
                pa.array(probs.max(axis=1)),
            ],
            ["lang_pred", "score"],
        )

    predicted = arrow_udf(predict, "lang_pred string, score double")(text_or_empty())
    unknown = struct(
        lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), lit(0.0).alias("score")
    )
    return when(text_or_empty().rlike(_LETTER), predicted).otherwise(unknown)


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[RaggedArray, np.ndarray]]:
    """Yield each text's distinct hashed n-grams and their counts, one chunk at a time."""
    for chunk in chunk_slices(texts, _BATCH_BYTES):
        padded = [f" {text} " for text in pc.utf8_lower(texts[chunk]).to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        # Pack the text index into the high bits of each key, so that one sort counts all texts.
        text_prefixes = np.arange(len(padded) + 1) << FEATURE_BITS
        text_prefixes = text_prefixes.astype(np.min_scalar_type(text_prefixes[-1]))
        char_prefixes = np.repeat(text_prefixes[:-1], [len(text) for text in padded])
        hashes = np.ones(len(code_points) + 1, np.uint32)
        keys = []
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ code_points[offset:]) * np.uint32(0x9E3779B1)
            within_text = char_prefixes[: len(hashes)] == char_prefixes[offset:]
            keys.append(
                (char_prefixes[offset:] | hashes >> (32 - FEATURE_BITS))[within_text]
            )
        sorted_keys = np.sort(np.concatenate(keys))
        starts = find_run_starts(sorted_keys)
        unique_keys = sorted_keys[starts]
        ngrams = (unique_keys % _NUM_FEATURES).astype(np.intp)
        yield RaggedArray(ngrams, np.searchsorted(unique_keys, text_prefixes)), np.diff(
            starts, append=len(sorted_keys)
        )


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature indices and L2-normalised sublinear TF-IDF values."""
    for ngrams, counts in _count_ngrams(texts):
        tfidf = RaggedArray(
            (1 + np.log(counts, dtype=np.float32)) * idf[ngrams.values], ngrams.offsets
        )
        for text_idx in range(len(ngrams)):
            values = tfidf[text_idx]
            yield ngrams[text_idx], values / math.sqrt(values @ values)


def _compute_idf(df: DataFrame) -> np.ndarray:
    """Compute each feature's IDF over all rows, using an extra counter for the row count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[_NUM_FEATURES] += len(batch)
            for ngrams, _ in _count_ngrams(batch["text"]):
                np.add.at(counts, ngrams.values, 1)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero, "texts": counts[nonzero]})

    partial_counts_df = df.select("text").mapInArrow(
        count_doc_freqs, "cell long, texts long"
    )
    (counts,) = _sum_to_dense(partial_counts_df, _NUM_FEATURES + 1)
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _sum_to_dense(sparse_df: DataFrame, size: int) -> np.ndarray:
    """Sum sparse rows by their ``cell`` index into one dense array per value column."""
    totals = sparse_df.groupBy("cell").sum(*sparse_df.columns[1:]).toArrow()
    dense = np.zeros((totals.num_columns - 1, size))
    dense[:, totals["cell"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    return dense


def _sample_per_language(
    df: DataFrame, lang_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample up to ``quota`` distinct texts per language by lowest hash.

    Adds the hash as ``lot`` and its rank within the language as ``place``.
    """
    lang_count = map_from_arrays(
        lit(list(lang_counts)), lit(list(lang_counts.values()))
    )[col("lang")]
    hashed_df = df.withColumn("lot", shiftrightunsigned(xxhash64("text", "lang"), 1))
    # Pre-filter by hash so that the window sorts little more than the quota for each language.
    candidates_df = hashed_df.where(
        col("lot") / 2.0**63 * lang_count <= 1.25 * quota + 16
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return candidates_df.withColumn("place", rank).where(col("place") <= quota)


def _fit_weights(
    train_df: DataFrame, languages: list[str], idf: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Fit the weights with data-parallel FTRL.

    The optimiser state is two accumulators per weight, so per-task updates can be averaged.
    """
    n_tasks = math.ceil(train_df.count() / training.rows_per_task)
    # Samples of large languages have low ``lot`` values, so rehash to interleave the languages.
    assigned_df = train_df.withColumns(
        {"task": col("lot") % n_tasks, "turn": xxhash64("lot")}
    )
    partitioned_df = assigned_df.repartition(n_tasks, "task")
    state = np.zeros((2, _NUM_FEATURES, len(languages)), np.float32)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        local_state = state.copy()
        examples = _compute_tfidf_vectors(shard["text"].combine_chunks(), idf)
        for (indices, values), lang in zip(examples, shard["lang"].to_pylist()):
            accumulators = local_state.take(indices, 1)
            local_state[:, indices] = _ftrl_step(
                accumulators, values, languages.index(lang), training
            )
        linear, squared = (local_state - state).reshape(2, -1)
        nonzero = np.flatnonzero(linear)
        return pa.table(
            {"cell": nonzero, "linear": linear[nonzero], "squared": squared[nonzero]}
        )

    for _ in range(training.epochs):
        updates_df = partitioned_df.groupBy("task").applyInArrow(
            train_shard, "cell long, linear float, squared float"
        )
        state += _sum_to_dense(updates_df, state[0].size).reshape(state.shape) / n_tasks
    return _compute_ftrl_weights(state, training)


def _compute_ftrl_weights(
    accumulators: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute the closed-form FTRL weights, which are exactly zero where ``|linear| <= l1``."""
    linear, squared = accumulators
    thresholded = linear.clip(-training.l1, training.l1) - linear
    return thresholded / (
        (training.smoothing + np.sqrt(squared)) / training.learning_rate + training.l2
    )


def _ftrl_step(
    accumulators: np.ndarray, values: np.ndarray, label: int, training: TrainingConfig
) -> tuple:
    """Return the updated linear and squared-gradient accumulators for one example's features."""
    linear, squared = accumulators
    weights = _compute_ftrl_weights(accumulators, training)
    errors = _softmax(values @ weights)
    errors[label] -= 1
    gradient = np.outer(values, errors)
    new_squared = squared + gradient**2
    sigma = (np.sqrt(new_squared) - np.sqrt(squared)) / training.learning_rate
    return linear + gradient - sigma * weights, new_squared


def _fit_temperature(
    holdout_df: DataFrame, model: Classifier, bias: np.ndarray
) -> float:
    """Grid-search the temperature that minimises log loss; return 1 if the holdout is empty.

    Rows are weighted by their inverse sampling rate. Labels are smoothed by ``1 / (n_rows + 1)``;
    otherwise a perfectly classified holdout would drive the temperature to zero.
    """
    temperatures = np.geomspace(0.01, 100, 301)
    n_rows = holdout_df.count()
    if not n_rows:
        return 1.0
    label_smoothing = 1 / (n_rows + 1)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = model.logits(batch["text"])
            one_hot = np.equal.outer(batch["lang"].to_pylist(), model.languages)
            targets = (1 - label_smoothing) * one_hot + label_smoothing / len(
                model.languages
            )
            targets *= np.exp(one_hot @ bias)[:, None]
            loss = [
                -(targets * _log_softmax(logits / t + bias)).sum() for t in temperatures
            ]
            yield pa.record_batch({"cell": np.arange(len(loss)), "loss": loss})

    (loss,) = _sum_to_dense(
        holdout_df.mapInArrow(compute_losses, "cell long, loss double"),
        len(temperatures),
    )
    return float(temperatures[loss.argmin()])


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(_log_softmax(logits))
