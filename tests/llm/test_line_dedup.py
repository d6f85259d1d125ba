"""Cut passages against comparing every passage of every text."""

import re

import pytest

from ledgerline.llm import line_dedup
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, least=50):
    """The words left of each text, by (id, text)."""
    first, texts = {}, {(key, text): WORD.findall(text or "") for key, text in rows}
    for (key, _), words in sorted(texts.items(), key=lambda x: x[0][0]):
        for i in range(len(words) - least + 1):
            first.setdefault(tuple(words[i : i + least]), (key, i))
    left = {}
    for (key, text), words in texts.items():
        cut = set()
        for i in range(len(words) - least + 1):
            doc, at = first[tuple(words[i : i + least])]
            if doc != key or i >= at + least:
                cut.update(range(i, i + least))
        left[key, text] = [w for i, w in enumerate(words) if i not in cut]
    return left


def spliced(n):
    """Made-up texts that share parts of each other's passages, so that neighbouring matches have different sources."""
    parts = [prose(i, 40 + 7 * i) for i in range(9)]
    return [(i, " ".join([prose(100 + i, 11 + i), parts[i % 9], parts[(i * 5 + 1) % 9], parts[(i // 3) % 9][: 60 + 9 * i], prose(200 + i, 9)])) for i in range(n)]


@pytest.mark.parametrize("least", [50, 20, 7])
def test_cuts_equal_comparing_all_passages(spark, sf0001, least):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    made_up = [(10**9 + i, t) for i, t in spliced(60)] + [(2 * 10**9, "again and " * 200), (2 * 10**9 + 1, None), (2 * 10**9 + 2, "")]
    docs = docs.unionByName(spark.createDataFrame(made_up, docs.schema))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = brute_force(rows, least)
    found = {r.doc_id: (r.text, r.removed_words) for r in line_dedup.without_repeats(docs, least).collect()}
    assert len(found) == len(rows)
    for key, text in rows:
        left, removed = found[key]
        assert WORD.findall(left or "") == expected[key, text], key
        assert removed == len(WORD.findall(text or "")) - len(expected[key, text])
        assert removed or left == text
    assert sum(r for _, r in found.values()) > 1000


def test_texts_are_cut_without_python_on_the_executors(spark, monkeypatch):
    plans = []

    def plan(df):
        plans.append(df._jdf.queryExecution().toString())
        return df

    keep, stored = line_dedup.Steps.keep, line_dedup.stored
    monkeypatch.setattr(line_dedup.Steps, "keep", lambda self, df, name: keep(self, plan(df), name))
    monkeypatch.setattr(line_dedup, "stored", lambda df, purpose: stored(plan(df), purpose))
    docs = spark.createDataFrame([(1, prose(1, 80)), (2, "Copied:\r\n " + prose(1, 80))], "doc_id long, text string").localCheckpoint()
    left = plan(line_dedup.without_repeats(docs))
    assert {r.doc_id: (r.text, r.removed_words) for r in left.collect()} == {1: (prose(1, 80), 0), 2: ("Copied:\r\n ", 80)}
    assert len(plans) > 3
    assert not [p for p in plans if "InArrow" in p or "InPandas" in p or "EvalPython" in p]
