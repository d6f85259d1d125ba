"""Operators over documents against brute force, and on awkward rows and empty tables."""

import collections
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import bpe, jobs, language_id, line_dedup, mixing, ngram_join, quality_model, quality_rules
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def brute_force_groups(rows, words, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets, parent, holders, shared = {}, {}, collections.defaultdict(list), collections.Counter()
    for key, text in rows:
        found = WORD.findall((text or "").translate(lower))
        sets[key] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
        parent[key] = key
        for shingle in sets[key]:
            holders[shingle].append(key)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for keys in holders.values():
        shared.update((a, b) for i, b in enumerate(keys) for a in keys[:i])
    for (a, b), both in shared.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {k: (len(s), root(k)) for k, s in sets.items()}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_equal_brute_force(spark, odd, words, percent):
    docs = documents(spark, odd)
    found = ngram_join.similar_groups(docs, ngram_join.Similarity(words, percent)).collect()
    expected = brute_force_groups([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], words, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_similar_groups_of_many_slightly_different_copies(spark):
    base = prose(5, 120).split()
    rows = [(i, " ".join([*base[:k], f"new{i}", *base[k + 1 :]])) for i, k in ((i, (i * 37) % 120) for i in range(60))]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), ngram_join.Similarity(4, 85)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force_groups(rows, 4, 85)


def test_open_keys_are_found_across_batches():
    rows = [(1, 5), (2, 5), (2, 5), (2, 6), (3, 1), (3, 1), (4, 1), (4, 2), (4, 3), (5, 9)]
    for size in (1, 2, 3, 10):
        batches = [pa.RecordBatch.from_pylist([{"key": k, "set_id": s} for k, s in rows[i : i + size]]) for i in range(0, len(rows), size)]
        found = [tuple(r.values()) for b in ngram_join._open_keys(iter(batches)) for r in b.to_pylist()]
        assert found == [(2, 5), (2, 6), (4, 1), (4, 2), (4, 3)]


def test_finer_sketches_rule_out_long_texts_that_differ(spark):
    texts = [" ".join(f"w{start + i}" for i in range(6000)) for start in (0, 200, 50_000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    (sets,) = ngram_join._sketched(ngram_join.Similarity(), iter([batch]))
    rows = spark.createDataFrame([(i, r["size"], r["sketch"], r["fine"]) for i, r in enumerate(sets.to_pylist())], "id int, size int, sketch array<long>, fine array<long>")
    pairs = rows.alias("x").join(rows.alias("y"), F.expr("x.id < y.id"))
    rough, fine = (pairs.where(may(80, "x", "y")).select("x.id", "y.id").collect() for may in (ngram_join._may_match, ngram_join._may_match_finely))
    assert len(rough) == 3 and [tuple(r) for r in fine] == [(0, 1)]


def test_quality_measures_equal_brute_force(spark, odd):
    def measures(text):
        text = text or ""
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in filter(WORD.search, text.split("\n")):
            repeated += line in seen
            seen.add(line)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)

    docs = documents(spark, odd)
    expected = {r.doc_id: measures(r.text) for r in docs.select("doc_id", "text").collect()}
    assert {r[0]: tuple(r[1:6]) for r in quality_rules.measure(docs, "doc_id").collect()} == expected


def test_clean_documents_are_kept_on_a_bad_host(spark):
    rows = [(i, "spam### " * 3 + prose(i, 40).replace(" ", "*** "), "bad") for i in range(30)] + [(100, prose(100, 200), "bad"), (101, prose(101, 200), "good")]
    kept = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), "source", "doc_id").where("kept").collect()
    assert sorted(r.doc_id for r in kept) == [100, 101]


def test_quality_scores_on_documents_not_learned_from(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality is not null")
    judged = jobs.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.95


def test_languages_of_documents_not_learned_from(spark, sf001):
    judged = jobs.document_languages(spark, sf001).where("held_out").join(documents(spark, sf001).select("doc_id", "lang"), "doc_id")
    assert judged.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.97


def test_token_ids_equal_those_of_the_tokenizers_library(spark, odd):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(bpe.vocabulary_path())
    special = [(-1, "a<|endoftext|>b ΑΣ Σας don't '' 123 \x1c\x85 é"), (-2, "ab" * 5000), (-3, None), (-4, "</w> <|startoftext|>")]  # made up
    docs = documents(spark, odd).select("doc_id", "text").union(spark.createDataFrame(special, "doc_id long, text string"))
    ids = {r.doc_id: r.token_ids for r in bpe.encode(docs, bpe.vocabulary_path()).collect()}
    texts = {r.doc_id: r.text for r in bpe.decode(bpe.encode(docs, bpe.vocabulary_path()), bpe.vocabulary_path()).collect()}
    for key, text in docs.collect():
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[key] == expected
        assert texts[key] == library.decode(expected, skip_special_tokens=False)


def test_mix_meets_its_targets(spark, odd):
    mixed = mixing.mix(documents(spark, odd))
    rows = mixed.collect()
    assert sorted(rows, key=str) == sorted(mixing.mix(documents(spark, odd)).collect(), key=str)
    taken, target = collections.Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[s] - t) <= 0.02 * t + 20 for s, t in target.items())


def test_excess_over_the_cap_is_shared_again():
    assert mixing.source_targets([10, 1000, 1000], mixing.MixPlan()) == pytest.approx([20, 2995 / 3, 2 * 2995 / 3])
    assert mixing.source_targets([0, 10], mixing.MixPlan()) == pytest.approx([0, 15])


def test_repeated_passages_are_cut_from_later_texts(spark):
    passage = prose(9, 72)
    rows = [(1, f"{prose(1, 90)}\n{passage}\n{prose(2, 90)}"), (2, f"{prose(3, 90)} {passage} {prose(4, 90)}"), (3, prose(5, 90)), (4, prose(5, 90)), (5, None)]
    found = {r.doc_id: r for r in line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].text for i in (1, 3, 5)] == [rows[0][1], rows[2][1], None]
    assert found[2].text == f"{prose(3, 90)} {prose(4, 90)}"
    assert found[4].text == ""


def test_repeats_are_cut_from_their_first_word_to_their_last(spark):
    passage = prose(9, 53)
    unbroken = prose(11, 51).replace(".", "").lower()
    rows = [(1, f"Here {passage} ends\n{prose(1, 30)}"), (2, f"There starts {passage} and goes on. {prose(2, 60)}")]
    rows += [(3, f"Zero {unbroken} one."), (4, f"\n Two {unbroken.replace(' ', chr(10), 3)} three."), (5, "again " * 120), (6, prose(9, 49))]
    found = {r.doc_id: (r.text, r.removed_words) for r in line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2] == (f"There starts and goes on. {prose(2, 60)}", 53)
    assert found[4] == ("\n Two three.", 51)
    assert found[5] == ("again " * 50, 70)
    assert all(found[i] == (rows[i - 1][1], 0) for i in (1, 3, 6))


def test_words_between_tabs_count_towards_a_passage(spark):
    words = prose(13, 60).split()
    table = "\n".join("\t".join(words[i : i + 5]) for i in range(0, 60, 5))
    docs = spark.createDataFrame([(1, table), (2, f"Copied:\n{table}")], "doc_id long, text string")
    assert {r.doc_id: (r.text, r.removed_words) for r in line_dedup.without_repeats(docs).collect()} == {1: (table, 0), 2: ("Copied:\n", 60)}


def test_texts_under_one_id_or_without_an_id(spark):
    shared, other = prose(21, 70), prose(22, 70)
    rows = [(1, f"{shared} one"), (1, f"two {shared}"), (1, f"two {shared}"), (None, f"{shared} three"), (None, other), (None, f"{other} four")]
    found = line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(*row, 0) for row in rows if row != rows[3]] + [(None, "three", 70)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


OPERATORS = {
    "groups": lambda d: ngram_join.similar_groups(d),
    "rules": lambda d: quality_rules.judge(d, "source", "doc_id"),
    "scores": lambda d: quality_model.score(d, d.select("doc_id", F.lit(1).alias("quality")), F.lit(True)),
    "tokens": lambda d: bpe.encode(d, bpe.vocabulary_path()),
    "mix": lambda d: mixing.mix(d),
    "languages": lambda d: language_id.identify(d, language_id.fit(d)),
    "lines": lambda d: line_dedup.without_repeats(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_awkward_rows_and_empty_tables(awkward, name):
    assert OPERATORS[name](awkward).count() == awkward.count()
    assert OPERATORS[name](awkward.where("doc_id < 0")).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, odd):
    import corpus_pipeline

    docs = documents(spark, odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd)
        assert after.columns == docs.columns
    assert "token_ids" in corpus_pipeline.run(spark, odd).columns
