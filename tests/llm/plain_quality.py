"""Reference quality score for one text, computed word by word and over all feature pairs."""

from collections import Counter
from itertools import pairwise
from math import exp, log1p, sqrt

import numpy as np

from rangeloom.llm.arrays import GOLDEN_GAMMA, mix64
from rangeloom.llm.quality import QualityModel
from tests.llm.support import plain_words

WORD_BUCKETS, FACT_BUCKETS = 2**16, 2**10


def word_bucket(word: bytes) -> int:
    chunks = [int.from_bytes(word[i : i + 8], "little") for i in range(0, len(word), 8)]
    salted = [
        (chunk + index * int(GOLDEN_GAMMA)) % 2**64
        for index, chunk in enumerate(chunks)
    ]
    return (
        sum(mix64(np.array(salted, np.uint64)).tolist()) % 2**64 * WORD_BUCKETS // 2**64
    )


def kind_of(byte: int) -> int:
    char = bytes([byte])
    separator_flags = [
        char in group for group in (b" \t", b"\n", b".?", b"!", b",;:'\"()-")
    ]
    class_flags = [char.islower(), char.isupper(), char.isdigit(), *separator_flags]
    return [*class_flags, char.isascii(), True].index(True)


def compute_text_features(text: str) -> list[float]:
    text_bytes = text.encode()
    words = [word.encode() for word in plain_words(text)]
    class_counts = Counter(map(kind_of, text_bytes))
    bucket_counts = Counter(map(word_bucket, words))
    trigrams = list(zip(words, words[1:], words[2:]))
    n_words = max(len(words), 1)
    ratios = [
        *(
            class_counts[char_class] / max(len(text_bytes), 1)
            for char_class in range(10)
        ),
        sum(len(word) <= 3 for word in words) / n_words,
        sum(left == right for left, right in pairwise(words)) / n_words,
        len(bucket_counts) / n_words,
        sum((n / n_words) ** 2 for n in bucket_counts.values()),
        (len(trigrams) - len(set(trigrams))) / max(len(trigrams), 1),
        1 / n_words,
    ]
    return [
        *map(sqrt, ratios),
        log1p(len(words)),
        log1p(sum(map(len, words)) / n_words),
    ]


def score(model: QualityModel, text: str, fact_buckets: list[int]) -> float:
    bucket_counts = Counter(word_bucket(word.encode()) for word in plain_words(text))
    dense_features = [
        *np.clip((compute_text_features(text) - model.centre) / model.spread, -4, 4)
        / 2,
        1,
    ]
    features = [
        *(
            (bucket, sqrt(n / bucket_counts.total()))
            for bucket, n in bucket_counts.items()
        ),
        *((WORD_BUCKETS + bucket, 1) for bucket in fact_buckets),
        *enumerate(dense_features, WORD_BUCKETS + FACT_BUCKETS),
    ]
    terms = np.array(
        [model.machine.weights[:, index] * value for index, value in features], float
    )
    interactions = np.triu(terms[:, 1:] @ terms[:, 1:].T, 1)
    return 1 / (1 + exp(-terms[:, 0].sum() - interactions.sum()))
