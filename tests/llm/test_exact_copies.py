"""Test exact deduplication by block content ID against direct text comparison."""

import re
from collections import Counter, defaultdict
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import length, lit, spark_partition_id, trim

from rangeloom.llm import exact_copies, queries
from rangeloom.llm.exact_copies import group_exact_duplicates
from rangeloom.llm.queries_sql import EXACT_COPIES_SQL
from tests.llm.support import make_corpus_df, make_edge_case_rows, generate_text
from tests.support import to_multiset


def assert_matches_brute_force(spark, rows, **options):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, len(text or "")))
    expected = Counter()
    for normalized_text, members in groups.items():
        members.sort(key=lambda member: (-member[1], member[0] is None, member[0] or 0))
        for rank, (doc_id, _) in enumerate(members):
            expected[
                doc_id, members[0][0], len(members), rank == 0, normalized_text
            ] += 1
    actual_df = group_exact_duplicates(
        make_corpus_df(spark, rows), summarize=lambda text: text, **options
    )
    assert to_multiset(actual_df.drop("identity")) == expected
    id_text_pairs = set(to_multiset(actual_df.select("identity", "summary")))
    assert len(id_text_pairs) == len(dict(id_text_pairs)) == len(groups)


def test_distinguishes_texts_with_reordered_blocks(any_session):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a", "a", "é", " "], k=size % 9)) for size in range(400)
    ]
    texts += ["ab" * size for size in range(9)] + [
        "ab" * size + "a" for size in range(8)
    ]
    assert_matches_brute_force(any_session, list(enumerate(texts)), block_bytes=2)


def test_edge_case_rows(spark):
    long_text = generate_text("long", 30_000)
    rows = make_edge_case_rows() + [
        (8, long_text.replace(" ", "\r\n")),
        (9, f"{long_text}."),
        (10, f"x{long_text[1:]}"),
    ]
    rows += [(11, "o\vn\fe"), (12, "o n e"), (13, "o\N{NO-BREAK SPACE}ne"), (14, "One")]
    assert_matches_brute_force(spark, rows, block_bytes=20_000)
    assert_matches_brute_force(spark, [])
    with pytest.raises(ValueError):
        group_exact_duplicates(make_corpus_df(spark, []), block_bytes=0)


def test_content_ids_are_unique_despite_bucket_hash_collisions(spark):
    blocks_df = spark.range(300).selectExpr("binary(string(id % 100)) as block")
    with_ids_df = exact_copies._assign_content_ids(blocks_df, ["block"], lit(7))
    assert (
        with_ids_df.distinct().count()
        == with_ids_df.select("name").distinct().count()
        == 100
    )


def test_hot_key_is_spread_across_partitions(strained):
    rows = [(n, "the same" if n % 3 == 0 else generate_text(n, 3)) for n in range(3000)]
    blocks_df = exact_copies._split_into_blocks(
        make_corpus_df(strained, rows), trim, length, 64
    )
    with_ids_df = exact_copies._named(
        blocks_df, ["block"], exact_copies._find_hot_keys(blocks_df, ["block"])
    )
    partition_sizes = to_multiset(
        with_ids_df.select(spark_partition_id(), "name").toArrow().select([0])
    )
    assert len(partition_sizes) == 5 and max(partition_sizes.values()) < 900
    assert max(to_multiset(with_ids_df.select("name")).values()) == 1000


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(EXACT_COPIES_SQL).to_arrow_table()
    actual_df = queries.exact_copies(spark, medium_dir)
    assert (actual_df.columns, to_multiset(actual_df)) == (
        expected.column_names,
        to_multiset(expected),
    )
    assert actual_df.where("not kept").count() > 0
