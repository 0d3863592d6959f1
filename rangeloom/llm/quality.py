"""Document quality scoring with a factorisation machine.

Each document is a sparse vector with three types of features: structural text statistics, hashed
categorical features such as its size bucket, and hashed words. The model learns low-rank
interactions among them, e.g. that a high symbol ratio is normal with some words but not others.
Scoring takes a single pass with no shuffle and is linear in the text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    xxhash64,
)

from rangeloom.llm.arrays import (
    Bags,
    parent_indices,
    ranges,
    rolling_hash,
    slices,
    start_offsets,
)
from rangeloom.llm.corpus import hash_sample, null_to_empty
from rangeloom.llm.factorization import FactorizationMachine, SparseRows, sigmoid
from rangeloom.llm.words import Texts, Words
from rangeloom.workspace import scratch_tables

# ASCII character classes whose ratios are used as features. Two implicit classes follow: all other
# ASCII characters, and all non-ASCII bytes.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n",
    ".?",
    "!",
    ",;:'\"()-",
)
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES) + (byte > 127),
    )
    for byte in range(256)
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_PHRASE_WORDS = 3

_WORD_HASH_BITS = 16
_METADATA_BUCKETS = 1 << 10
_METADATA_OFFSET = 1 << _WORD_HASH_BITS
_STATISTICS_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
_MAX_Z_SCORE = 4.0


def _compute_text_statistics(texts: Texts, words: Words, bags: Bags) -> np.ndarray:
    """Compute character class ratios, word length and repetition statistics, one row per text."""
    row_offsets = np.repeat(
        np.arange(len(texts.lengths)) * _N_CHAR_CLASSES, texts.lengths + 1
    )
    class_counts = np.bincount(
        row_offsets + texts.symbols(_CHAR_CLASS_BY_BYTE),
        minlength=len(texts.lengths) * _N_CHAR_CLASSES,
    )
    class_counts = class_counts.reshape(-1, _N_CHAR_CLASSES)
    class_counts[:, _CHAR_CLASS_BY_BYTE[0]] -= 1
    text_idx = parent_indices(words.counts)
    n_words = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(n_words)) / n_words

    word_lengths = words.ends - words.starts
    repeats_previous = np.zeros(len(text_idx), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    n_ngrams = np.maximum(words.counts - _PHRASE_WORDS + 1, 0)
    ngram_hashes = rolling_hash(words.hashes, _PHRASE_WORDS)[
        ranges(words.firsts, n_ngrams)
    ]
    ratios = [
        *(class_counts / np.maximum(texts.lengths, 1)[:, None]).T,
        mean_per_text(word_lengths <= 3),
        mean_per_text(repeats_previous),
        bags.sizes / n_words,
        bags.totals(bags.counts**2.0) / n_words**2.0,
        (n_ngrams - Bags.of(ngram_hashes, n_ngrams).sizes) / np.maximum(n_ngrams, 1),
        1 / n_words,
    ]
    return np.column_stack(
        [
            *np.sqrt(ratios),
            np.log1p(words.counts),
            np.log1p(mean_per_text(word_lengths)),
        ]
    )


def _extract_features(texts: pa.Array) -> tuple[Bags, np.ndarray]:
    flat_texts = Texts.of(texts)
    words = Words.of(flat_texts)
    bags = Bags.of(words.hashes, words.counts, _WORD_HASH_BITS)
    return bags, _compute_text_statistics(flat_texts, words, bags)


def _build_feature_matrix(
    bags: Bags, z_scores: np.ndarray, category_ids: pa.Array
) -> SparseRows:
    """Concatenate L2-normalised word features, categories, standardised statistics and a bias."""
    category_ids = category_ids.flatten().to_numpy().reshape(len(bags.sizes), -1)
    scaled_stats = np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE) / 2
    fixed_values = np.hstack(
        [np.ones(category_ids.shape), scaled_stats, np.ones((len(category_ids), 1))]
    )
    stat_indices = _STATISTICS_OFFSET + np.arange(scaled_stats.shape[1] + 1)
    fixed_indices = np.hstack(
        [_METADATA_OFFSET + category_ids, np.tile(stat_indices, (len(category_ids), 1))]
    )
    sizes = bags.sizes + fixed_values.shape[1]
    is_word = np.zeros(sizes.sum(), bool)
    is_word[ranges(start_offsets(sizes), bags.sizes)] = True
    indices = np.empty(len(is_word), np.int32)
    values = np.empty(len(is_word), np.float32)
    indices[is_word], values[is_word] = bags.ids, np.sqrt(bags.shares())
    indices[~is_word], values[~is_word] = fixed_indices.ravel(), fixed_values.ravel()
    return SparseRows(indices, values, sizes)


def _input_columns(metadata: Sequence[str]) -> list[Column]:
    """Return the text and hashed categorical features (size bucket and ``metadata`` columns)."""
    text = null_to_empty("text")
    category_cols = [floor(log2(octet_length(text) + 1.0)), *map(F.col, metadata)]
    hashed = [
        pmod(F.hash(lit(i), col), lit(_METADATA_BUCKETS))
        for i, col in enumerate(category_cols)
    ]
    return [text.alias("text"), array(*hashed).alias("facts")]


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> pa.Table:
    valid_labels = labels.select("doc_id", "label").dropna()
    sampled_labels = broadcast(hash_sample(valid_labels, max_rows))
    examples = (
        docs.select("doc_id", *_input_columns(metadata))
        .join(sampled_labels, "doc_id")
        .drop("doc_id")
    )
    with scratch_tables(docs.sparkSession) as save:
        examples = save(
            examples.distinct().withColumn("ticket", xxhash64(*examples.columns))
        )
        sizes = (
            examples.select("ticket", octet_length("text"))
            .orderBy("ticket")
            .take(max_rows)
        )
        selected_hashes, remaining_bytes = [], max_bytes
        for row_hash, size in sizes:
            if size <= remaining_bytes:
                selected_hashes.append(row_hash)
                remaining_bytes -= size
        selected_table = pa.table({"ticket": pa.array(selected_hashes, pa.int64())})
        selected_df = docs.sparkSession.createDataFrame(selected_table)
        return (
            examples.join(broadcast(selected_df), "ticket").toArrow().sort_by("ticket")
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model with the mean (``centre``) and std (``spread``) of its training statistics."""

    machine: FactorizationMachine | None
    centre: np.ndarray
    spread: np.ndarray
    metadata: Sequence[str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        metadata: Sequence[str] = (),
        rank: int = 8,
        max_rows: int = 8000,
        max_bytes: int = 32 << 20,
    ) -> "QualityModel":
        """Train on ``labels``, which maps ``doc_id`` to a binary ``label`` (0 or 1).

        Samples at most ``max_rows`` untruncated texts totalling at most ``max_bytes``. Label rows
        with nulls are dropped, identical examples are deduplicated, and conflicting ones are kept.
        ``metadata`` lists categorical columns of ``docs``; null is treated as its own category.
        """
        sample = _sample_training_data(docs, labels, metadata, max_rows, max_bytes)
        if not len(sample):
            return cls(None, np.empty(0), np.empty(0), metadata)
        batch_features = [
            _extract_features(batch["text"]) for batch in slices(sample.to_batches())
        ]
        batch_arrays = [
            (bags.ids, bags.counts, bags.sizes, stats) for bags, stats in batch_features
        ]
        ids, counts, sizes, statistics = map(np.concatenate, zip(*batch_arrays))
        mean = statistics.mean(axis=0)
        std = np.maximum(statistics.std(axis=0), 0.01)
        category_ids = sample["facts"].combine_chunks()
        features = _build_feature_matrix(
            Bags(ids, counts, sizes), (statistics - mean) / std, category_ids
        )
        targets = pc.cast(sample["label"], pa.float64()).to_numpy()
        machine = FactorizationMachine.fit(
            features, targets, _STATISTICS_OFFSET + len(mean) + 1, rank
        )
        return cls(machine, mean, std, metadata)

    def score(self) -> Column:
        """Return the probability that a row's label is 1, or 0.5 if there was no training data."""
        if self.machine is None:
            return lit(0.5)

        def predict_proba(texts: pa.Array, category_ids: pa.Array) -> pa.Array:
            margins = []
            for batch in slices(
                [pa.record_batch({"text": texts, "facts": category_ids})]
            ):
                bags, statistics = _extract_features(batch["text"])
                features = _build_feature_matrix(
                    bags, (statistics - self.centre) / self.spread, batch["facts"]
                )
                margins.append(self.machine.margins(features))
            return pa.array(sigmoid(np.concatenate(margins)))

        return arrow_udf(predict_proba, "double")(*_input_columns(self.metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1. Null text is scored as empty.

    Rows are scored independently, so null and duplicate ids pass through.
    """
    return docs.select("doc_id", model.score().alias("score"))
