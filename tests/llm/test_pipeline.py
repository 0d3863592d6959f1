"""End-to-end pipeline tests on a corpus with one injected case per stage."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from rangeloom.llm.tokens import read_tokenizer
from tests.llm.support import replace_every_nth_word, generate_text
from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, row string, node int"
)


def run(spark, folder, rows, benchmark_rows):
    docs = [(doc_id, text, lang, None, "clash", 1) for doc_id, text, lang in rows]
    pq.write_table(
        make_arrow_table(docs, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(benchmark_rows, "item_id long, text string"),
        folder / "benchmark.parquet",
    )
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    languages = ["north", "south"] * 10
    clean_rows = [
        (n, generate_text(n, 100, lang), lang) for n, lang in enumerate(languages)
    ]
    clean_rows += [
        (20, generate_text("long", 20_000), None),
        (None, generate_text("no id", 50), "north"),
    ]
    benchmark_text = generate_text("item", 12)
    dirty_rows = [
        (30, None, "north"),
        (31, "", None),
        (32, "12 + 34", "south"),
        (33, replace_every_nth_word(clean_rows[0][1], 100, 50), "north"),
        clean_rows[1],
        (34, f"{generate_text(34, 50)} {benchmark_text}", "north"),
        # The password is fake test data.
        (
            35,
            f"{generate_text(35, 50)} password: hunter22 {generate_text(-35, 9)}",
            "north",
        ),
    ]
    ids_by_doc = defaultdict(list)
    for piece in (
        run(spark, tmp_path, clean_rows + dirty_rows, [(0, benchmark_text)])
        .orderBy("start")
        .collect()
    ):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_buffer(read_tokenizer())
    expected = {doc_id: text for doc_id, text, _ in clean_rows}
    expected[35] = dirty_rows[-1][1].replace("hunter22", "[REDACTED]")
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == expected


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert run(spark, tmp_path, [], [(0, "an item")]).count() == 0
