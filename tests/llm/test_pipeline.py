"""End-to-end tests that the packed sequences reflect every stage of the corpus pipeline."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from lurescan.llm.queries import default_tokenizer
from lurescan.sources.tables import create_literal_df
from tests.llm.corpora import make_edge_case_rows, make_documents_df, generate_text


def run_pipeline(spark, data_dir, rows, benchmark_items):
    make_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_literal_df(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_all_stages_and_preserves_clean_text(spark, tmp_path):
    original = generate_text(1, 2500)
    shared_passage = generate_text(2, 60)
    benchmark_text = generate_text(3, 20)
    rows = [
        (n, f"{generate_text(n, 70)}\nAll about our shop", "shop")
        for n in range(10, 17)
    ]
    rows += [
        (1, original),
        (2, original + " more"),
        (3, f"{shared_passage} {generate_text(4, 60)}"),
        (4, f"{shared_passage} {generate_text(5, 60)}"),
    ]
    rows += [
        (5, f"{generate_text(6, 60)} {benchmark_text}"),
        (6, "too short"),
        *make_edge_case_rows(),
    ]
    chunks = (
        run_pipeline(spark, tmp_path, rows, [(1, benchmark_text), (2, None)])
        .orderBy("start")
        .collect()
    )

    token_ids_by_doc = defaultdict(list)
    for chunk in chunks:
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert set(token_ids_by_doc) == {
        1,
        3,
        4,
        *range(10, 17),
        -3,
        9006,
        9008,
        None,
        2**62,
    }
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected_texts = {
        1: original,
        3: f"{shared_passage} {generate_text(4, 60)}",
        4: generate_text(5, 60),
        10: generate_text(10, 70),
    }
    assert {
        doc_id: tokenizer.decode(token_ids_by_doc[doc_id][:-1])
        for doc_id in expected_texts
    } == expected_texts


def test_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).count() == 0
