"""Detect and redact secrets: known formats by regex, all others by randomness testing.

Every long token is scored with the tests in `rangeloom.llm.randomness`. The detection threshold is
calibrated per stratum (encoding and length bucket): a first pass builds a histogram of the scores
of distinct tokens, and each stratum gets the most permissive threshold that keeps its estimated
false discovery rate (FDR) within the target. Rows are otherwise processed independently, and only
token checksums are shuffled, never the tokens themselves.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline, length

from rangeloom.functions.columns import ColumnOrName
from rangeloom.llm.arrays import map_texts
from rangeloom.llm.randomness import infer_encoding, randomness_p_value
from rangeloom.llm.words import Texts, nonzero_runs

# Known secret formats: kind -> (regex whose last group captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
REDACTED = "[REDACTED]"

MIN_TOKEN_LENGTH = 20
_TOKEN_CHARACTERS = ascii_letters + digits + "+/_-"
_TOKEN_PATTERN = re.compile(f"[{re.escape(_TOKEN_CHARACTERS)}]{{{MIN_TOKEN_LENGTH},}}")
_ALPHANUMERIC_TOKEN_PATTERN = re.compile(f"[A-Za-z0-9]{{{MIN_TOKEN_LENGTH},}}")
# Some long words pass the randomness tests by chance, so word-like tokens are skipped. This misses
# 1.6% of base-32 keys and 0.15% of base-36 keys at the minimum length, and fewer longer ones.
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_IS_TOKEN_BYTE = bytes(chr(byte) in _TOKEN_CHARACTERS for byte in range(256))

# A token's level is floor(-log2(p-value)). Half of all random strings are at level 0, a quarter at
# level 1, and so on. Only tokens in the first _LEVELS levels can be flagged.
_LEVELS = 10
# Count twice as many levels, because near misses show how close non-random strings come.
_COUNTED_LEVELS = 2 * _LEVELS
# These first levels contain three quarters of all random strings and almost no non-random ones.
_CLEAN_LEVELS = 2


class _Candidate(NamedTuple):
    start: int
    end: int
    stratum: str
    level: int
    token: str


def _score_token(token: re.Match) -> Iterator[_Candidate]:
    if not _WORD_PATTERN.fullmatch(token[0]) and (encoding := infer_encoding(token[0])):
        p_value = randomness_p_value(token[0], encoding)
        if (level := int(-math.log2(p_value or 2**-_COUNTED_LEVELS))) < _COUNTED_LEVELS:
            length_bucket = int(2 * math.log2(len(token[0]) / MIN_TOKEN_LENGTH))
            yield _Candidate(
                *token.span(), f"{encoding}/{length_bucket}", level, token[0]
            )


def _candidates(texts: pa.Array) -> Iterator[tuple[int, _Candidate]]:
    """Yield (text index, candidate) for possibly random tokens, including parts of paths or names."""
    flat_texts = Texts.of(texts)
    starts, ends = nonzero_runs(flat_texts.symbols(_IS_TOKEN_BYTE))
    for text_idx in np.unique(
        flat_texts.owner(starts[ends - starts >= MIN_TOKEN_LENGTH])
    ).tolist():
        text = texts[text_idx].as_py()
        for token in _TOKEN_PATTERN.finditer(text):
            parts = (
                []
                if token[0].isalnum()
                else _ALPHANUMERIC_TOKEN_PATTERN.finditer(text, *token.span())
            )
            for part in (token, *parts):
                yield from ((text_idx, candidate) for candidate in _score_token(part))


def _score_texts(texts: pa.Array) -> pa.Array:
    scores: list[list[tuple]] = [[] for _ in range(len(texts))]
    for text_idx, candidate in _candidates(texts):
        checksum = blake2b(candidate.token.encode(), digest_size=8).digest()
        scores[text_idx].append((candidate.stratum, candidate.level, checksum))
    score_type = pa.struct(
        {"stratum": pa.string(), "level": pa.int32(), "checksum": pa.binary()}
    )
    return pa.array(scores, pa.list_(score_type))


def find_threshold_level(
    counts: Sequence[int],
    false_discovery_rate: float,
    occurrences: Sequence[int] | None = None,
) -> int:
    """Return the highest level at which a stratum's tokens can be flagged as secrets.

    ``counts`` and ``occurrences`` are the distinct and total token counts per level. The FDR limit
    must hold for both, because identifiers repeat far more often than keys. Returns 0 if no level
    satisfies it.
    """
    valid_thresholds = [
        set(_thresholds_within_fdr(counts, weights, false_discovery_rate))
        for weights in (counts, occurrences or counts)
    ]
    return max(set.intersection(*valid_thresholds), default=0)


def _thresholds_within_fdr(
    counts: Sequence[int], weights: Sequence[int], max_fdr: float
) -> Iterator[int]:
    """Yield the thresholds whose estimated FDR, weighted by ``weights``, is at most ``max_fdr``.

    False discoveries are taken as the smaller of two conservative estimates:

    1. The flagged tokens in excess of the expected number of random tokens, extrapolated from the
       first levels. A deficit at one level does not offset an excess at a higher level.
    2. An extrapolation from near misses. Non-random strings get more frequent as the level rises,
       so a flagged level has no more of them than the average unflagged level. This estimate is
       what allows an isolated key to be detected.
    """
    estimated_random_count = sum(counts[:_CLEAN_LEVELS]) / (1 - 2**-_CLEAN_LEVELS)
    flagged, excess = 0, 0.0
    for level, (count, weight) in enumerate(zip(counts[:_LEVELS], weights)):
        flagged += weight
        if level >= _CLEAN_LEVELS:
            residual = count - estimated_random_count / 2 ** (level + 1)
            excess = max(excess + residual * (weight / count if residual > 0 else 1), 0)
        tail_weights = weights[level + 1 :]
        near_misses = (
            (level + 1) * sum(tail_weights) / len(tail_weights)
            if tail_weights
            else math.inf
        )
        if flagged and min(excess, near_misses) <= max_fdr * flagged:
            yield level


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector with a randomness threshold per stratum.

    ``levels`` maps each stratum to the highest level treated as random. The default is level 0.
    """

    levels: Mapping[str, int]

    @classmethod
    def calibrate(
        cls, docs: DataFrame, false_discovery_rate: float = 0.05
    ) -> "SecretScanner":
        """Fit the thresholds on all texts, collecting at most a few thousand counts to the driver.

        Each distinct token is one trial, so duplicates of a key do not make it look less random.
        """
        schema = "array<struct<stratum string, level int, checksum binary>>"
        scores = docs.select(inline(map_texts("text", _score_texts, schema)))
        token_counts = scores.groupBy(*scores.columns).count()
        histogram = token_counts.groupBy("stratum", "level").agg(
            F.count("*"), F.sum("count")
        )
        counts, occurrences = (
            defaultdict(lambda: [0] * _COUNTED_LEVELS) for _ in range(2)
        )
        for stratum, level, *totals in histogram.collect():
            counts[stratum][level], occurrences[stratum][level] = totals
        return cls(
            {
                stratum: find_threshold_level(
                    level_counts, false_discovery_rate, occurrences[stratum]
                )
                for stratum, level_counts in counts.items()
            }
        )

    def spans(self, text: ColumnOrName, whole_matches: bool = False) -> Column:
        """Return a text's secret spans as ``kind``, ``start`` and exclusive ``end``, in code points.

        Spans are sorted by start, then by kind in `SECRET_PATTERNS` order with `RANDOM_KIND` last.
        Kinds may overlap, but a random token inside another span is dropped. Null has no spans.
        An assignment's span covers its value, or starts at its name if ``whole_matches`` is set.
        """
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return map_texts(
            text,
            lambda texts: pa.array(
                self._find(texts, whole_matches), pa.list_(span_type)
            ),
            "array<struct<kind string, start long, end long>>",
        )

    def redacted(self, text: ColumnOrName) -> Column:
        """Replace each contiguous run of secrets with `REDACTED`. Return null if there are none."""

        def redact(texts: pa.Array) -> pa.Array:
            pairs = zip(texts, self._find(texts, whole_matches=False))
            masked = [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in pairs
            ]
            return pa.array(masked, pa.string())

        return map_texts(text, redact, "string")

    def _find(
        self, texts: pa.Array, whole_matches: bool
    ) -> list[list[tuple[str, int, int]]]:
        spans_by_text: list[list[tuple[str, int, int]]] = [
            [] for _ in range(len(texts))
        ]
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            regex = re.compile(pattern, re.ASCII)
            group = 0 if whole_matches else regex.groups
            for text_idx in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                matches = regex.finditer(texts[text_idx].as_py())
                valid_matches = (
                    match for match in matches if len(match[regex.groups]) >= min_length
                )
                spans_by_text[text_idx] += [
                    (kind, *match.span(group)) for match in valid_matches
                ]
        for text_idx, candidate in _candidates(texts):
            if candidate.level <= self.levels.get(candidate.stratum, 0):
                spans_by_text[text_idx].append(
                    (RANDOM_KIND, candidate.start, candidate.end)
                )
        return [list(_drop_covered_spans(spans)) for spans in spans_by_text]


def _drop_covered_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, max_end = [], 0
    for _, start, end in spans:
        if start > max_end or not parts:
            parts += [text[max_end:start], REDACTED]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` (see `SecretScanner.spans`).

    Null and duplicate IDs pass through. Null and empty texts have no spans.
    """
    scanner = SecretScanner.calibrate(docs, false_discovery_rate)
    return docs.select("doc_id", scanner.spans("text", whole_matches).alias("spans"))


def redact_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns.

    Null texts and texts without secrets are unchanged. If an ``n_chars`` column exists, it is
    recomputed for the redacted rows.
    """
    redacted = SecretScanner.calibrate(docs, false_discovery_rate).redacted("text")
    updates = {"text": coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length(redacted), "n_chars")
    return docs.withColumns(updates)
