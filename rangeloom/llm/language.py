"""Language identification by cross-parsing, based on Ziv and Merhav (1993).

A text is split into phrases, each the longest match in a language's reference text plus one
symbol. The phrase count times the bits needed to encode an offset into that reference estimates
the cross-entropy, and the language with the lowest estimate is predicted. Texts are compared as
lower-case UTF-8, with each run of non-letter ASCII characters collapsed to one space.

Languages are also scored against a baseline of encoding the text as raw bytes. A text that no
reference can compress, such as one in another script, matches no language and scores near 0. An
unknown language in a known script usually still compresses, and is classified as the closest
known language.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from rangeloom.functions.columns import ColumnOrName
from rangeloom.llm.arrays import map_texts, ranges, start_offsets
from rangeloom.llm.words import Texts

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
# Prefer at least this many texts per reference, so that no single text dominates a language.
_MIN_DISTINCT_TEXTS = 32
# Texts are split into fixed-size lanes and parsed in up to _SWEEPS vectorised passes. Lanes that
# have not converged by then are parsed sequentially.
_LANE_BYTES = 256
_SWEEPS = 4
# Phrases are strongly correlated, so this many bits count as one doubling of the odds.
_BITS_PER_DOUBLING = 8
# Cap on the base-2 log-odds, so that a score never rounds to 0.
_MAX_DOUBLINGS = 64
_SYMBOL_BITS = 8


def normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated normalised texts, each ending in a space, and their lengths."""
    flat = Texts.of(pc.utf8_lower(texts))
    symbols = flat.symbols(_LETTERS_ONLY)
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return symbols[keep_mask], np.add.reduceat(keep_mask, flat.starts, dtype=np.int64)


def suffix_automaton(reference: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix automaton, returned as a byte-to-column map and a transition table.

    State 0 is the initial state. No transition leads to it, so 0 also marks the end of a match.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0
    for symbol in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if depth[target] > depth[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    columns = np.zeros(256, np.uint8)
    columns[sorted(transitions[0])] = np.arange(1, len(transitions[0]) + 1)
    table = np.zeros(
        (len(transitions), len(transitions[0]) + 1),
        np.min_scalar_type(len(transitions)),
    )
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    states, symbols, targets = np.array(edges, np.int64).reshape(-1, 3).T
    table[states, columns[symbols]] = targets
    return columns, table


def _parse_lanes(
    lanes: np.ndarray, has_prev: np.ndarray, columns: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Count mismatches per lane, resuming from the previous lane's end state where ``has_prev``.

    That state is not known in advance. However, two parses of a text soon reach a common phrase
    boundary and agree from there on, so nearly all lanes converge after re-parsing those whose
    start state has changed.
    """
    start_state, end_state, mismatches = np.zeros((3, len(lanes)), np.int64)
    stale = np.arange(len(lanes))
    width = np.int64(table.shape[1])
    for _ in range(_SWEEPS):
        encoded = lanes[stale].T.tobytes().translate(columns.tobytes())
        states = np.empty((_LANE_BYTES + 1, len(stale)), table.dtype)
        states[0] = start_state[stale] = end_state[stale - 1] * has_prev[stale]
        for step, column in enumerate(
            np.frombuffer(encoded, np.uint8).reshape(_LANE_BYTES, -1)
        ):
            table.take(states[step] * width + column, out=states[step + 1], mode="clip")
        end_state[stale], mismatches[stale] = states[-1], np.count_nonzero(
            states[1:] == 0, axis=0
        )
        if not len(
            stale := np.flatnonzero(start_state != np.roll(end_state, 1) * has_prev)
        ):
            break
    for lane in stale.tolist():
        while (
            lane < len(lanes)
            and has_prev[lane]
            and start_state[lane] != end_state[lane - 1]
        ):
            start_state[lane] = end_state[lane - 1]
            path = list(
                accumulate(
                    columns[lanes[lane]].tolist(), table.item, initial=start_state[lane]
                )
            )
            end_state[lane], mismatches[lane] = path[-1], path[1:].count(0)
            lane += 1
    return mismatches


def count_phrases(
    symbols: np.ndarray,
    lengths: np.ndarray,
    automata: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Count the phrases that end in a mismatch, for each normalised text and automaton."""
    lane_counts = lengths // _LANE_BYTES + 1
    lanes = np.zeros((lane_counts.sum(), _LANE_BYTES), np.uint8)
    lanes.ravel()[ranges(start_offsets(lane_counts) * _LANE_BYTES, lengths)] = symbols
    has_prev = ranges(0, lane_counts) > 0
    padding = lane_counts * _LANE_BYTES - lengths
    mismatches = np.column_stack(
        [_parse_lanes(lanes, has_prev, *automaton) for automaton in automata]
    )
    return np.add.reduceat(mismatches, start_offsets(lane_counts)) - padding[:, None]


def _confidence(bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the probability of each text's lowest-cost language.

    Probabilities are normalised over all languages and the raw-byte baseline.
    """
    costs = np.column_stack([bits, lengths * _SYMBOL_BITS])
    log_odds = (bits.min(axis=1, keepdims=True) - costs) / _BITS_PER_DOUBLING
    return 1 / np.exp2(np.minimum(log_odds, _MAX_DOUBLINGS)).sum(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model holding a normalised reference text per language."""

    references: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        texts_per_language: int = 240,
        bytes_per_language: int = 64 << 10,
        max_languages: int = 200,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, skipping rows with no label or no letters.

        Whole texts are sampled by content hash, short ones first, until a language reaches
        ``texts_per_language`` or ``bytes_per_language``. With the defaults, an automaton takes
        about 15 MB for a Latin script.
        Raises ValueError for more than ``max_languages`` labels, to bound the broadcast size.
        """
        valid_df = labelled_df.select("lang", "text").where(
            col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
        )
        text_hash = xxhash64("text")
        counts_df = valid_df.groupBy("lang").agg(
            approx_count_distinct(text_hash).alias("texts")
        )
        counts = dict(counts_df.take(max_languages + 1))
        if len(counts) > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        if not counts:
            return cls({})
        n_texts = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
            col("lang")
        ]
        n_bytes = octet_length("text")
        is_long = n_bytes > bytes_per_language // _MIN_DISTINCT_TEXTS
        window = Window.partitionBy("lang").orderBy(
            when(is_long, n_bytes), text_hash, "text"
        )
        within_limits = (row_number().over(window) <= texts_per_language) & (
            F.sum(n_bytes).over(window) - n_bytes < bytes_per_language
        )
        sample_df = valid_df.where(
            pmod(text_hash, n_texts) < 2 * texts_per_language
        ).distinct()
        samples = defaultdict(list)
        for lang, text, _ in sorted(
            sample_df.withColumn("fits", within_limits).where("fits").collect()
        ):
            samples[lang].append(text)
        return cls(
            {
                lang: normalize(pa.array(texts))[0].tobytes()
                for lang, texts in samples.items()
            }
        )

    def identify(self, spark: SparkSession, text: ColumnOrName) -> Column:
        """Return a struct of the most likely ``lang`` and its probability as ``score``.

        Ties are broken by language name in ascending order. The result is `UNDETERMINED` with
        score 0 if the text is null or has no letters, or if the model has no languages.
        """
        langs = sorted(self.references)
        if not langs:
            return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        references = [self.references[lang] for lang in langs]
        automata = spark.sparkContext.broadcast(list(map(suffix_automaton, references)))
        phrase_bits = (
            np.log2([len(reference) + 1 for reference in references]) + _SYMBOL_BITS
        )

        def classify(texts: pa.Array) -> pa.Array:
            symbols, lengths = normalize(texts)
            bits = count_phrases(symbols, lengths, automata.value) * phrase_bits
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            lang = pc.if_else(
                has_letter, pa.array(langs).take(bits.argmin(axis=1)), UNDETERMINED
            )
            score = pc.if_else(has_letter, _confidence(bits, lengths), 0.0)
            return pa.StructArray.from_arrays([lang, score], ["lang", "score"])

        return map_texts(text, classify, "struct<lang string, score double>")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using `LanguageModel.identify`.

    Predictions depend only on the text, so null and duplicate ids pass through.
    """
    predictions_df = docs.select(
        "doc_id", model.identify(docs.sparkSession, "text").alias("found")
    )
    return predictions_df.select(
        "doc_id", col("found.lang").alias("lang_pred"), "found.score"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text has a letter and scores at least ``min_score`` for a known language.

    Rows are returned unchanged. A model with no languages cannot score texts, so it keeps every
    text that has a letter.
    """
    if not model.references:
        return docs.where(col("text").rlike(_LETTER_PATTERN))
    score = model.identify(docs.sparkSession, "text")["score"]
    return docs.where((score > 0) & (score >= min_score))
