"""Test the executor-side array helpers against pure Python reference results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rangeloom.llm.arrays import ranges, rolling_hash, rebatch_by_key
from rangeloom.llm.minimizers import minimizer_runs
from rangeloom.llm.words import Texts, Words
from tests.llm.support import plain_words, generate_text


@settings(deadline=None)
@given(st.lists(st.text("aAb9é ,\n\0", max_size=40), min_size=1, max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(Texts.of(pa.array(texts)))
    expected = [plain_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes.tolist()))


def test_minimizer_runs_cover_each_window_once_across_blocks():
    texts = Texts.of(
        pa.array(
            ["", generate_text(1, 12_000), "short", "ab" * 40, generate_text(2, 9)]
        )
    )
    runs = minimizer_runs(
        texts.symbols(), texts.starts, texts.lengths, gram=7, window=20
    )
    ngram_hashes = rolling_hash(texts.symbols(), 7)
    window_starts = ranges(texts.starts, np.maximum(texts.lengths - 19, 0))
    assert np.array_equal(
        ranges(texts.starts[runs.text] + runs.start, runs.windows), window_starts
    )
    min_hashes = ngram_hashes[window_starts[:, None] + np.arange(14)].min(axis=1)
    assert (np.repeat(runs.key, runs.windows) == min_hashes.view(np.int64)).all()
    assert runs.recurs[runs.text == 3].tolist() == [True]


@given(st.lists(st.integers(0, 4), min_size=1), st.integers(1, 5))
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
