"""End-to-end pipeline test on a corpus with one case per stage."""

import hashlib

import corpus_pipeline
from tests.llm.support import collect_by_id, documents, random_text
from tests.support import make_df


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    footer = f"{random_text('footer', 9)}\n{random_text('small print', 9)}"
    benchmark_item = random_text("item", 25)
    original = random_text("original", 200)
    cases = [
        (f"{random_text(0, 90)}\n{footer}", f"{random_text(0, 90)}\n{footer}"),
        ("404 ### 500", None),
        (f"{random_text(2, 90)}\n{footer}", random_text(2, 90)),
        (original, original),
        (f"{original} and more", None),
        (f"{random_text(5, 60)} {benchmark_item} {random_text(6, 60)}", None),
        (original, None),
    ]
    texts, expected_texts = zip(*cases)
    documents(*texts).write.parquet(f"{tmp_path}/documents.parquet")
    make_df("item_id long, text string", (0, benchmark_item)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    rows = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert {doc_id: row.decoded_sha256 for doc_id, row in rows.items()} == {
        n: hashlib.sha256(text.encode()).hexdigest()
        for n, text in enumerate(expected_texts)
        if text
    }
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows.values())
