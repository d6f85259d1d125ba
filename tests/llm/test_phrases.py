"""Mined phrases against counting every phrase."""

import collections
import re

import pytest

from ledgerline.llm import phrases
from ledgerline.llm.phrases import PhraseRule, top_phrases
from tests.llm.conftest import prose

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, top=2000, min_count=30):
    counts, totals = collections.Counter(), collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if a >= min_count and len(p) > 2}
    longer = collections.Counter()
    for (lang, *words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                longer[lang, *words[i : i + n]] = max(longer[lang, *words[i : i + n]], a)
    found = collections.defaultdict(list)
    for (lang, *words), a in frequent.items():
        if 100 * longer[lang, *words] < 80 * a:
            parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(words).encode(), *parts[k]))
    return {
        (lang, rank, p.decode(), -a, left, right, totals[lang], -s)
        for lang, phrases in found.items()
        for rank, (s, a, p, left, right) in enumerate(sorted(phrases)[:top], 1)
    }


@pytest.mark.parametrize("sample", [0.0, 0.3])
def test_phrases_equal_those_of_counting_all(spark, odd, sample):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    expected = brute_force([(r.text, r.lang) for r in docs.select("text", "lang").collect()], top=500)
    found = [tuple(r) for r in top_phrases(docs, PhraseRule(sample=sample), top=500).collect()]
    assert len(found) == len(expected) > 250
    assert set(found) == expected


def test_phrases_of_awkward_rows(spark, awkward):
    found = {tuple(r) for r in top_phrases(awkward, PhraseRule(min_count=5)).collect()}
    assert found == brute_force([(r.text, r.lang) for r in awkward.collect()], min_count=5)
    assert top_phrases(awkward.where("doc_id < 0")).count() == 0


def test_phrases_end_at_punctuation_and_ignore_case(spark):
    rows = [("New  York\tcity. New york", None), ("new YORK, city new", "und"), (prose(1, 20), "en")] * 15
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n) for r in top_phrases(spark.createDataFrame(rows, "text string, lang string")).collect()}
    assert found == {("und", "new york"): (45, 60, 45, 135)}


def test_phrases_are_not_named_again_in_every_part(spark, monkeypatch):
    tables = {}

    def stored(df, purpose, write=phrases.stored):
        tables[purpose] = write(df, purpose)
        return tables[purpose]

    monkeypatch.setattr(phrases, "stored", stored)
    rows = [(f"{prose(i % 40, 30)}. {prose(1000 + i, 10)}", "en") for i in range(1600)]
    phrases.phrase_counts(spark.createDataFrame(rows, "text string, lang string").repartition(16))
    named = tables["phrase-texts"].where("id is not null")
    assert named.select("id").distinct().count() > 1000
    assert named.count() < 4 * named.select("id").distinct().count()
