"""Statistical tests of whether a string is uniformly random over its encoding's alphabet.

The tests follow Knuth, The Art of Computer Programming, section 3.3.2.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Encodings used for secret keys, smallest alphabet first, mapped to their character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}
_ALPHABETS = {name: "".join(char_classes) for name, char_classes in ENCODINGS.items()}
_PATTERNS = {
    name: re.compile(f"[{re.escape(alphabet)}]+")
    for name, alphabet in _ALPHABETS.items()
}
# High-, medium- and low-frequency letters in Latin-script words.
_LETTER_FREQUENCY_TIERS = ("aeinorst", "bcdfghlmpu", "jkqvwxyz")
_LETTER_CELLS = {
    name: [
        cell
        for tier in _LETTER_FREQUENCY_TIERS
        if (cell := "".join(c for c in alphabet if c.lower() in tier))
    ]
    for name, alphabet in _ALPHABETS.items()
}
_MIN_P_VALUE = 1e-300


def infer_encoding(token: str) -> str | None:
    """Return the narrowest matching encoding, or None if there is none or the token is numeric."""
    if token.isdigit():
        return None
    return next(
        (name for name, pattern in _PATTERNS.items() if pattern.fullmatch(token)), None
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return P(X >= ``statistic``) for a chi-squared variable with ``dof`` degrees of freedom."""
    half = statistic / 2
    if dof % 2:
        tail = math.erfc(math.sqrt(half))
        term = 2 * math.exp(-half) * math.sqrt(half / math.pi)
    else:
        tail, term = 0.0, math.exp(-half)
    for step in range(1, dof // 2 + 1):
        tail += term
        term *= half / (step + dof % 2 / 2)
    return min(tail, 1.0)


def _two_sided_p_value(deviation: float, variance: float) -> float:
    return math.erfc(abs(deviation) / math.sqrt(2 * variance))


def uniformity_test(counts: Counter, cells: Sequence[str]) -> float:
    """Return the chi-squared p-value for uniformity over ``cells``, ignoring other characters."""
    observed = [sum(counts[character] for character in cell) for cell in cells]
    if not (expected_per_char := sum(observed) / sum(map(len, cells))):
        return 1.0
    expected = [expected_per_char * len(cell) for cell in cells]
    statistic = sum((obs - exp) ** 2 / exp for obs, exp in zip(observed, expected))
    return chi_squared_tail(statistic, len(cells) - 1)


def runs_test(values: Sequence[int], size: int) -> float:
    """Return the p-value for values crossing the alphabet's midpoint on half of the steps."""
    crossings = sum(
        (2 * prev < size) != (2 * curr < size) for prev, curr in pairwise(values)
    )
    steps = len(values) - 1
    return _two_sided_p_value(crossings - steps / 2, steps / 4)


def serial_correlation_test(values: Sequence[int], size: int) -> float:
    """Return the p-value for zero correlation between consecutive values."""
    mean = (size - 1) / 2
    variance = (size**2 - 1) / 12
    product_sum = sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values))
    return _two_sided_p_value(product_sum / variance, len(values) - 1)


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine all p-values with Fisher's method. The result is roughly uniform for random strings.

    Uniformity is tested by character, by character class and by letter frequency tier. Only the
    last two have much power on short strings, where they detect words and identifiers by their lack
    of digits, uppercase letters or rare letters.
    """
    alphabet = _ALPHABETS[encoding]
    counts = Counter(token)
    values = list(map(alphabet.index, token))
    p_values = (
        uniformity_test(counts, alphabet),
        uniformity_test(counts, ENCODINGS[encoding]),
        uniformity_test(counts, _LETTER_CELLS[encoding]),
        runs_test(values, len(alphabet)),
        serial_correlation_test(values, len(alphabet)),
    )
    fisher_statistic = -2 * sum(
        math.log(max(p_value, _MIN_P_VALUE)) for p_value in p_values
    )
    return chi_squared_tail(fisher_statistic, 2 * len(p_values))
