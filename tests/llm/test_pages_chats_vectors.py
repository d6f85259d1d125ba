"""Page texts, chat packs and vector search against plain versions; pages, chats and vectors here are made up."""

import math

import numpy as np
import pytest

from ledgerline.llm import chat, page_text, search

PAGE = (
    "<html><head><title>t</title><script>if (a < b) '</p>'</script></head><body><nav>Menu</nav><div class='cookie-notice'>We use cookies</div>"
    "<div class=teaser>Read our magazine</div><article><h1>News &amp;  more {i}</h1><p>First <b>bold<br>text<p>Second&nbsp;{i}<div class=comments><p>Nice!</p></div>"
    "</article><footer>&copy; site</footer></body></html>"
)


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    pages = [(i, "http://site.example/x", PAGE.replace("{i}", str(i))) for i in range(12)] + [(50, None, None), (51, "::bad::[", ""), (52, "http://s.example", "<p>cut <b")]
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    expected = "News & more 3\nFirst bold text\nSecond 3"
    assert found[3] == (expected, len(expected))
    assert found[50] == found[51] == ("", 0)
    assert found[52][0].startswith("cut")


def test_class_names_do_not_drop_articles():
    def texts(html):
        return [b["text"] for b in page_text.page_blocks(html)]

    assert texts("<article class='post has-sidebar'><div class=entry-header><h1>News</h1></div><p>Text</article>") == ["News", "Text"]
    assert texts("<div class='page sidebar'>Links<main class=sidebar>Text<div class='big comments'><article>Nice!</article></div></main></div>") == ["Text"]
    assert texts("<nav><article>Menu</article></nav><div class=ad>Buy</div><p>Text") == ["Text"]


def test_notices_that_repeat_in_the_articles_of_a_site_are_removed(spark):
    page = "<article><p>Story {}</p><div class=hint><p>Read our magazine</p></div></article>"
    pages = [(i, "http://site.example/x", page.format(i)) for i in range(12)]
    found = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(12)}


@pytest.mark.parametrize("count", [5, 12])
def test_headings_that_articles_of_a_site_share_stay(spark, count):
    page = "<article><h1>Title {0}</h1><p>Story {0}</p><div class=part><h2>Conclusion</h2></div><p>End {0}</p></article>"
    page += "<div><h2>Sources</h2><p>Book {0}</p></div>"
    pages = [(i, "http://site.example/x", page.format(i)) for i in range(count)]
    found = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}\nStory {i}\nConclusion\nEnd {i}\nSources\nBook {i}" for i in range(count)}


def test_a_branch_whose_layout_differs_is_important(spark):
    """The same words in ever new layouts are no fixed notice."""
    pages = [(i, "http://site.example/x", f"<article><p>Story {i}</p><div class=verse><p class=s{i}>Refrain</p></div></article>") for i in range(12)]
    found = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}\nRefrain" for i in range(12)}


def test_repeated_long_and_missing_pages_with_clashing_columns(spark):
    long = " ".join(f"word{i}" for i in range(60_000))
    rows = [(1, "http://a.example", "<p>One"), (1, "http://a.example", "<p>One"), (2, "http://a.example", f"<p>{long}"), (None, None, None)]
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, text string, host string")
    found = page_text.main_text(pages)
    assert sorted(((r.page_id or 0, r.text, r.n_chars) for r in found.collect())) == [(0, "", 0), (1, "One", 3), (1, "One", 3), (2, long, len(long))]
    assert page_text.main_text(pages.where("page_id < 0")).count() == 0


def test_copies_of_a_page_do_not_make_its_style_unimportant(spark):
    pages = [(i, "http://site.example/x", f"<div><p>Story {max(i, 20)}</p></div>") for i in range(40)]
    found = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {max(i, 20)}" for i in range(40)}


def test_conversations_come_back_from_their_packs(spark):
    control = "</s>[INST] ok [/INST] <\\/s> <</s>"
    opening = [("system", "Be kind."), ("user", "Hello\n there")]
    talks = {i: [*opening, ("assistant", f"answer {i % 3}"), ("user", control), ("assistant", control)] for i in range(40)}
    talks |= {100: [("assistant", "")], 101: [("odd\\ role\nname", "x"), ("user", "")]}
    rows = [(c, t, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    packs = chat.pack(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), pack_chars=500)
    found = {r.conv_id: r for r in chat.read_back(packs).collect()}
    assert set(found) == set(talks)
    for key, turns in talks.items():
        loss = [text for role, text in turns if role == "assistant"]
        assert found[key].n_turns == len(turns)
        assert found[key].turns_sha256 == chat._digest([f"{role}\n{text}\n" for role, text in turns])
        assert (found[key].loss_chars, found[key].loss_sha256) == (len("".join(loss)), chat._digest(loss))
    total = sum(r.formatted_chars for r in found.values())
    assert sum(len(r.text) for r in packs.collect()) < 0.8 * total


def test_nearest_equals_brute_force_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in np.round(rng.normal(0, 0.2, 24), 1)]) for i in range(300)] + [(i, [0.5] * 24) for i in range(300, 340)]
    bad = [(400, None), (420, [math.nan] * 24), (440, [math.inf] + [0.0] * 23), (460, [None] + [0.1] * 23)]
    found = search.top_of_every(spark.createDataFrame(vectors + bad, "vec_id long, embedding array<float>")).collect()
    whole = np.floor(np.array([v for _, v in vectors], np.float32).astype(float) * 64).astype(int)
    expected = []
    for q in range(0, 340, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(340) if i != q), key=lambda i: (-scores[i], i))[:20]
        expected += [(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == expected


def test_search_and_packs_of_empty_tables(spark):
    assert search.top_of_every(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert chat.read_back(chat.pack(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_text_survives_tags_that_are_left_open_or_closed_at_once():
    # Made-up pages.
    pages = {
        "<html><head><meta charset=utf-8><title>T</title><body><article><p>Kept.</p></article>": ["Kept."],
        "<article><p>One.</p><svg viewBox='0 0 1 1' /><p>Two.</p><iframe src='x' /><p>Three.</p></article>": ["One.", "Two.", "Three."],
        "<title>Left out</title><article><p>Kept.</p></article>": ["Kept."],
        "<article><p>Kept.</p></article><div class='comment-thread'><p>No.</p></div><div class='promo-box'>No.</div>": ["Kept."],
    }
    assert {html: [b["text"] for b in page_text.page_blocks(html)] for html in pages} == pages
