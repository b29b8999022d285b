"""Tests for co-training between views and for accuracy on held-out labels."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32

from sidewise.llm.documents import read_documents
from sidewise.llm.quality import CoTraining
from sidewise.llm.queries import quality_scores
from sidewise.llm.views import build_document_views
from sidewise.sources.tables import read_table
from tests.llm.support import DOCUMENT_SCHEMA, collect_by_id, documents, random_text
from tests.support import make_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_content_view_learns_unlabelled_word_from_metadata_pseudo_labels():
    def make_rows(first_id: int, count: int, word: str, source: str) -> list[tuple]:
        ids = range(first_id, first_id + count)
        return [(n, f"{random_text(n, 12)} {word}", "en", source, 90) for n in ids]

    docs = make_df(
        DOCUMENT_SCHEMA,
        *make_rows(0, 150, "theorem", "journal"),
        *make_rows(150, 150, "jackpot", "farm"),
        *make_rows(300, 150, "lottery", "farm"),
        *make_rows(450, 1, "lottery", "unheard of"),
    )
    labels = make_df(LABEL_SCHEMA, *((n, int(n < 150)) for n in range(300)))
    baseline, cotrained = (
        collect_by_id(CoTraining(rounds=n).score(docs, labels))[450] for n in (0, 1)
    )
    assert baseline.quality_content == pytest.approx(0.5, abs=0.25)
    assert cotrained.quality_content < 0.05
    assert cotrained.quality_score < 0.5


@pytest.mark.parametrize("ending", ["", " page{}"], ids=["exact copies", "near copies"])
def test_detects_toxic_words_when_a_third_of_rows_are_duplicates(ending):
    # The texts and insults are synthetic test data.
    insults = ["dolt", "oaf", "lout", "twit"]
    toxic = [f"{random_text(n, 12)} {insults[n % 4]}" for n in range(160)]
    clean = [random_text(n, 13) for n in range(160, 800)]
    duplicates = [
        f"{random_text('copied', 400)} dolt{ending.format(n)}" for n in range(400)
    ]
    labels = make_df(
        "doc_id long, toxic int", *((n, int(not 160 <= n < 800)) for n in range(1200))
    )
    trainer = CoTraining(targets=("toxic",), rounds=1)
    scores = trainer.score(
        documents(*toxic, *clean, *duplicates), labels.where("doc_id >= 40")
    )
    is_flagged = [row.toxic_score > 0.5 for row in collect_by_id(scores).values()]
    assert all(is_flagged[:40]) and all(is_flagged[800:])
    assert not any(is_flagged[160:800])


def test_deduplicates_labelled_and_pseudo_labelled_training_examples(monkeypatch):
    good = [(f"{random_text(n, 12)} theorem", "journal") for n in range(150)]
    bad = [(f"{random_text(n, 12)} jackpot", "farm") for n in range(150, 301)]
    pages = [*good, *bad[:150], *[bad[0]] * 100, *[bad[150]] * 100]
    rows = [(n, text, "en", source, 90) for n, (text, source) in enumerate(pages)]
    labels = make_df(LABEL_SCHEMA, *((n, int(n < 150)) for n in range(350)))
    example_counts = []
    original_learn = CoTraining._learn

    def learn_spy(trainer, examples):
        example_counts.append(examples.where("view = 'content'").count())
        return original_learn(trainer, examples)

    monkeypatch.setattr(CoTraining, "_learn", learn_spy)
    CoTraining(rounds=1).fit(
        build_document_views(make_df(DOCUMENT_SCHEMA, *rows), ["source"]), labels
    )
    assert example_counts == [300, 301]


def test_scores_default_to_one_half_without_valid_labels():
    labels = make_df(LABEL_SCHEMA, (0, 1), (0, 0), (1, None), (None, 1), (99, 1))
    scores = CoTraining(rounds=1).score(documents("some text", None), labels)
    assert collect_sorted_rows(scores) == [(0, 0.5, 0.5, 0.5), (1, 0.5, 0.5, 0.5)]


def test_holdout_scores_are_accurate_and_calibrated(spark, tables_named):
    data_dir = tables_named("sf0.1").path
    labels = read_table(spark, data_dir, "labels")
    is_holdout = crc32(F.hex("doc_id")) % 3 == 0
    trainer = CoTraining(targets=("quality", "toxic"))
    scores = trainer.score(read_documents(spark, data_dir), labels.where(~is_holdout))
    holdout = scores.join(labels.where(is_holdout), "doc_id").toPandas()
    for target in trainer.targets:
        y_score = holdout[f"{target}_score"]
        y_true = holdout[target]
        assert (y_score.round() == y_true).mean() > 0.93
        assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.03)


def test_keeps_most_good_documents_and_rejects_most_bad_ones(spark, corpus):
    scored = (
        quality_scores(spark, corpus.path)
        .toPandas()
        .merge(corpus.pandas("FROM labels"))
    )
    is_good = (scored.quality == 1) & (scored.toxic == 0)
    assert scored.keep[is_good].mean() > 0.95
    assert scored.keep[~is_good].mean() < 0.5
