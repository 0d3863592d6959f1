"""Test secret scanning. All keys and passwords in this module are fake test data."""

import re
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random
from statistics import NormalDist

import pyarrow.parquet as pq
import pyspark
import pytest
from pyspark.sql.functions import lit

from rangeloom.llm.queries import secret_spans
from rangeloom.llm.randomness import (
    ENCODINGS,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
    runs_test,
    serial_correlation_test,
    uniformity_test,
)
from rangeloom.llm.secret_scan import (
    SecretScanner,
    find_threshold_level,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import make_corpus_df, make_edge_case_rows

NAME_PARTS = "get set User Name Http Request Builder Factory Index Value List Map Json 2 64".split()


def make_fake_key(seed, encoding, length):
    return "".join(Random(seed).choices("".join(ENCODINGS[encoding]), k=length))


def find_known_secret_patterns(text, group=1):
    assign = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [("assign", f"(?ia){assign}", 6), ("access", "(AKIA[A-Z0-9]+)", 20)]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in [*patterns, ("hex", "([0-9a-f]+)", 24)]
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def whole_matches(text):
    return find_known_secret_patterns(text, group=0)


@pytest.mark.parametrize(
    "statistic, freedom",
    [(3.841, 1), (5.991, 2), (7.815, 3), (15.507, 8), (82.529, 63)],
)
def test_chi_squared_tail_matches_tabulated_critical_values(statistic, freedom):
    assert chi_squared_tail(statistic, freedom) == pytest.approx(0.05, abs=1e-4)


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_keys_have_approximately_uniform_p_values(encoding):
    p_values = [
        randomness_p_value(make_fake_key(seed, encoding, 32), encoding)
        for seed in range(1000)
    ]
    assert 0.4 < sum(p_value > 0.5 for p_value in p_values) / 1000 < 0.6
    assert sum(p_value < 0.001 for p_value in p_values) <= 10


@pytest.mark.parametrize(
    "token",
    [
        "abcdefghijklmnopqrstuvwxyz012345",
        "a1" * 16,
        "internationalizations",
        "x" * 20 + "42",
    ],
)
def test_patterns_and_words_fail_randomness_tests(token):
    assert randomness_p_value(token, infer_encoding(token)) < 0.001


def test_threshold_is_stricter_when_non_random_strings_are_common():
    key_counts = [500, 250, 125, 62, 31, 16, 8, 4, 2, 1]
    assert find_threshold_level(key_counts, 0.05) == 9
    assert find_threshold_level([*key_counts[:6], 300, 900, 2000, 5000], 0.05) == 5


def test_detects_keys_among_identifiers(spark):
    rng = Random(0)
    keys = [
        make_fake_key(n, encoding, 24 + n % 40)
        for encoding in ENCODINGS
        for n in range(40)
    ]
    identifiers = ["".join(rng.choices(NAME_PARTS, k=7)) for _ in range(3000)]
    docs = make_corpus_df(
        spark, [(n, f"é {token}, said") for n, token in enumerate(keys + identifiers)]
    )
    flagged = [row.doc_id for row in find_secrets(docs).collect() if row.spans]
    true_positives = sum(doc_id < len(keys) for doc_id in flagged)
    assert true_positives > 0.95 * len(keys)
    assert true_positives >= 0.95 * len(flagged)


def test_p_values_match_hand_calculations():
    def approx_two_sided_p(z_score):
        return pytest.approx(2 * NormalDist().cdf(-z_score))

    assert uniformity_test(Counter("aaaaaabb?"), "ab") == approx_two_sided_p(2**0.5)
    assert uniformity_test(Counter("123"), "ab") == 1
    assert runs_test([0, 3, 1, 2, 0], 4) == approx_two_sided_p(2)
    assert serial_correlation_test([0, 0, 0, 1, 1], 2) == approx_two_sided_p(1)


def detect_random_tokens(spark, texts):
    rows = find_secrets(make_corpus_df(spark, enumerate(texts))).collect()
    spans = ((texts[row.doc_id], span) for row in rows for span in row.spans)
    return [
        text[span.start : span.end] for text, span in spans if span.kind == "random"
    ]


@pytest.mark.parametrize("n_keys", [0, 12, 60])
def test_source_code_identifiers_are_not_flagged(spark, n_keys):
    code = [
        path.read_text()
        for path in sorted(Path(pyspark.__file__).parent.glob("ml*/*.py"))
    ]
    keys = {make_fake_key(n, "base62", 20 + 7 * n % 30) for n in range(n_keys)}
    flagged = detect_random_tokens(
        spark, [*code, *(f'connect("{key}")' for key in sorted(keys))]
    )
    assert sum(token not in keys for token in flagged) <= 0.05 * len(flagged)
    assert len(keys.intersection(flagged)) >= 0.8 * n_keys


def test_duplicate_keys_do_not_affect_calibration(spark):
    keys = [make_fake_key(n, "base62", 32) for n in range(50)]
    unique_docs, duplicated_docs = (
        make_corpus_df(spark, enumerate(texts))
        for texts in (keys, keys + keys[:9] * 300)
    )
    assert SecretScanner.calibrate(unique_docs) == SecretScanner.calibrate(
        duplicated_docs
    )


def test_redacts_single_key_and_preserves_long_words(spark):
    words = "uncharacteristically Counterrevolutionaries UNCHARACTERISTICALLY"
    docs = make_corpus_df(
        spark, [(1, words), (2, f"use {make_fake_key(3, 'base36', 20)} now")]
    )
    assert [row.text for row in redact_secrets(docs).collect()] == [
        words,
        "use [REDACTED] now",
    ]


def test_handles_known_patterns_and_edge_case_rows(spark):
    hex_key = "ab12" * 7
    access_key = "AKIA" + "A1" * 8
    texts = [
        f"😀 PassWord' : 'hunter22' token=short apikey={hex_key}, secret=token=abcdef",
        f"{access_key} {access_key[:-1]} x{hex_key}g {hex_key[:23]} api_key={access_key}",
        "toKen=abcdefgh token=abc token\t=abcdefgh",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 10))
    actual = find_secrets(make_corpus_df(spark, rows)).collect()
    assert [(r.doc_id, list(map(tuple, r.spans))) for r in actual] == [
        (doc_id, find_known_secret_patterns(text)) for doc_id, text in rows
    ]
    assert find_secrets(make_corpus_df(spark, [])).count() == 0


def test_redaction_changes_only_secrets(spark):
    key = make_fake_key(1, "base62", 40)
    rows = [
        (1, f"é token={'ab12' * 7}. then /v1/keys/{key}?x"),
        (2, "nothing"),
        (3, None),
    ]
    docs = make_corpus_df(spark, rows).withColumn("n_chars", lit(-1).cast("long"))
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes
    first, *rest = redacted.select("text", "n_chars").collect()
    assert re.fullmatch(
        r"é token=\[REDACTED] then (/v1/keys/)?\[REDACTED]\?x", first.text
    )
    assert (first.n_chars, rest) == (len(first.text), [("nothing", -1), (None, -1)])


def test_query_matches_reference_patterns(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    expected = dict(zip(table["doc_id"], map(whole_matches, table["text"])))
    actual = secret_spans(spark, medium_dir).collect()
    assert len(actual) == len(expected) and any(expected.values())
    for row in actual:
        serialized = [
            f"{kind}:{start}:{end}" for kind, start, end in expected[row.doc_id]
        ]
        assert row.base_sha256 == sha256(",".join(serialized).encode()).hexdigest()
        kinds = [kind for kind, _, _ in expected[row.doc_id]]
        assert list(row[1:4]) == [
            kinds.count(kind) for kind in ("assign", "access", "hex")
        ]
        assert set(serialized) <= set(row.spans.split(","))


def test_query_matches_reference_patterns_on_fuzzed_texts(spark, tmp_path):
    # These fragments are fake test data and include non-ASCII letters that case-fold to ASCII.
    parts = [
        "password",
        "PASSWD",
        "Secret",
        "token",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "\u017f",
    ]
    parts += [
        "AKIA",
        "AKIA" + "A1" * 8,
        "ab12" * 3,
        "AB12" * 6,
        "abcde",
        *"\"' ==:.-\n\0é😀",
    ]
    rng = Random(5)
    texts = [None, *("".join(rng.choices(parts, k=n % 120)) for n in range(4000))]
    texts.append("é word " * 200_000 + f"token={'0f' * 12}")
    make_corpus_df(spark, enumerate(texts)).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(secret_spans(spark, str(tmp_path)).collect())
    for row, spans in zip(actual, map(whole_matches, texts), strict=True):
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [serialized.count(kind) for kind in ("assign", "access", "hex")]
        assert list(row[1:5]) == [*counts, sha256(serialized.encode()).hexdigest()]
    assert all(sum(row[column] for row in actual) > 100 for column in (1, 2, 3))


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake test data.
    expected = {
        "😀 PassWord' : 'hunter22'": "assign:2:23",
        f'token = "{"ab12" * 6}"': "assign:0:33,hex:9:33",
        f"my_api_key=AKIA{'A1' * 8}": "assign:3:31,access:11:31",
        f"{'0' * 23}apikey=abcdef": "hex:0:24,assign:23:36",
        "password = abcde": "",
    }
    make_corpus_df(spark, enumerate(expected)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(secret_spans(spark, str(tmp_path)).collect())
    assert [(row.spans, row.base_sha256) for row in actual] == [
        (serialized, sha256(serialized.encode()).hexdigest())
        for serialized in expected.values()
    ]
