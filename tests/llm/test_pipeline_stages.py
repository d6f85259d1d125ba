"""What each stage of the corpus pipeline keeps, cuts and drops; all texts are made up for the tests."""

import collections

import corpus_pipeline
from ledgerline.llm import bpe
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "en", "a" if i < 100 else "b", len(text or "")) for i, text in texts.items()], SCHEMA)


def test_quality_rules_drop_poor_documents_alone(spark):
    clean = {i: prose(i, 120) for i in range(1, 9)}
    docs = documents(spark, clean | {20: "too short", 21: None, 22: "", 23: "buy this now " * 60})
    assert {r.doc_id: r.text for r in corpus_pipeline.reject_poor(spark, docs, "").collect()} == clean


def test_line_dedup_cuts_later_repeats_and_keeps_every_document(spark):
    passage = prose(9, 60)
    texts = {1: f"{prose(1, 40)}\n{passage}", 2: f"{prose(2, 40)}\n{passage}\n{prose(3, 40)}", 3: prose(4, 45), 4: passage}
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, documents(spark, texts), "").collect()}
    assert {i: r.text.split() for i, r in found.items()} == {1: texts[1].split(), 2: f"{prose(2, 40)} {prose(3, 40)}".split(), 3: texts[3].split(), 4: []}
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_one_document_of_each_group_of_near_copies_stays(spark):
    texts = {1: prose(1, 150), 2: prose(2, 150), 3: f"{prose(1, 149)} changed", 4: prose(2, 150), 5: "", 6: None, 7: ""}
    kept = corpus_pipeline.keep_one_of_each(spark, documents(spark, texts), "").collect()
    assert {r.doc_id: r.text for r in kept} == {i: texts[i] for i in (1, 2, 5, 6, 7)}


def test_the_mix_repeats_whole_documents(spark):
    texts = {i: prose(i, 50) for i in (*range(20), *range(100, 120))}
    rows = corpus_pipeline.mix_sources(spark, documents(spark, texts), "").collect()
    copies = collections.Counter(r.doc_id for r in rows)
    assert all(r.text == texts[r.doc_id] for r in rows)
    assert {i: copies[i] for i in range(20)} == dict.fromkeys(range(20), 2)  # weighs three times as much, up to its cap
    assert abs(sum(copies[i] for i in range(100, 120)) - 20) <= 1


def test_token_ids_stand_for_the_whole_text(spark):
    texts = {1: "river stone amber", 2: None, 3: "candle " * 3000}
    tokens = corpus_pipeline.tokenize(spark, documents(spark, texts), "")
    decoded = bpe.decode(tokens, bpe.vocabulary_path()).collect()  # the vocabulary marks where words end
    assert {r.doc_id: r.text.replace("</w>", "").split() for r in decoded} == {i: (t or "").split() for i, t in texts.items()}
