"""Removing passages that repeat earlier text, by winnowing over word hashes.

A passage is a run of ``min_words`` words, wherever it starts and ends in its lines; blanks
and line ends between the words do not matter.  Every passage that occurs earlier is cut,
so longer repeats are cut from their first word to their last.

Comparing all passages would shuffle a row per word, so most are ruled out or settled first.
In every stretch of words the one with the smallest hash is an anchor, and the words from
there on are its fingerprint.  The stretch and the fingerprint together are as long as a
passage, so equal passages have an equal fingerprint at the same place, and a passage whose
fingerprint occurs once repeats nothing.

A match is extended from anchor to anchor: where the passages at two neighbouring anchors
occur in the same earlier text at the same distance, everything between them does too.  Only
what is left, the words before, behind and between such matches, is compared word by word.
That misses nothing, as the first occurrence of a passage is never inside a match with
earlier text.

All of it is DataFrame functions.  Word hashes are computed once per text, then the text's row is multiplied, a row per word,
and filtered within one compiled stage, so no such row is stored or shuffled unless it is an anchor or an open passage.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import Steps, stored

MIN_WORDS = 50
_RARE_BLANKS = "\t\x0b\f\r"
_LONGEST = (1 << 63) - 1
_BLANK, _LETTER = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"


def _stretch(min_words: int) -> int:
    """How many words after the first of a passage its anchor lies at most."""
    return min_words * 2 // 3


def _word_hashes(text: str) -> Column:
    """Hashes of the words of a text; splitting at one character takes half the time of splitting at a pattern."""
    rare = reduce(or_, (F.contains(F.col(text), F.lit(blank)) for blank in _RARE_BLANKS))
    words = F.when(rare, F.split(text, f"{_BLANK}+")).otherwise(F.split(F.replace(F.col(text), F.lit("\n"), F.lit(" ")), " "))
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def _gram(at: str, n: int) -> Column:
    """Hash of the ``n`` words from word ``at`` on."""
    return F.xxhash64(F.slice("hashes", F.col(at) + 1, F.lit(n)))


def _anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """One row for each anchor of a text.

    hash and passage: hashes of its fingerprint and of the whole passage from there, null if the text ends before.
    at: its word.  low: the first passage that it is the anchor of; the last one starts at ``at`` or before.
    """
    stretch = _stretch(min_words)
    hashed = texts.select("id", "text_hash", _word_hashes("text").alias("hashes"))
    # An outer explode, as Spark would compute the hashes a second time to leave out texts without words.
    starts = hashed.select("*", F.posexplode_outer("hashes").alias("low", "_word"))
    # The anchor changes where the word that left the stretch or the one that entered it is the least.
    few, shared = (F.array_min(F.slice("hashes", F.col("low") + 1, F.lit(n))) for n in (min(stretch, 5), stretch))
    entered = F.least(F.get("hashes", F.col("low") + stretch), F.lit(_LONGEST - 1)) + 1  # of equal words the first is the anchor
    edges = F.least(F.get("hashes", F.col("low") - 1), entered)
    starts = starts.where((F.col("low") <= F.size("hashes") - min_words) & ((F.col("low") == 0) | (few >= edges) & (shared >= edges)))
    words = F.slice("hashes", F.col("low") + 1, F.lit(stretch + 1))
    found = starts.withColumn("at", (F.col("low") + F.array_position(words, F.array_min(words)) - 1).cast("int"))
    passage = F.when(F.col("at") <= F.size("hashes") - min_words, _gram("at", min_words))
    return found.select("id", "text_hash", _gram("at", min_words - stretch).alias("hash"), passage.alias("passage"), "at", "low")


def _open_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Hash and first word of the passages that start in the ranges ``open`` of a text."""
    hashed = texts.select("id", "text_hash", "own", "open", _word_hashes("text").alias("hashes"))
    ranges = hashed.select("id", "text_hash", "own", "hashes", F.explode_outer("open").alias("range")).where("range.low <= range.high")
    starts = ranges.select("id", "text_hash", "own", "hashes", F.explode_outer(F.sequence("range.low", "range.high")).alias("at"))
    return starts.where(F.col("at") <= F.size("hashes") - min_words).select("id", "text_hash", "own", _gram("at", min_words).alias("hash"), "at")


def _open(min_words: int) -> Column:
    """Ranges (low, high) of first words of the passages that the array ``anchors`` does not show to be repeats.

    Passages at two anchors that occur in the same text at the same distance, and have no word between them, show it of all
    that start between the two.  Looking back a few anchors finds nearly all of these; the others are compared in full.
    """
    match = f"c.line = a.line and c.at <= a.low and a.at <= c.at + {min_words}"
    shown = f"coalesce(exists(slice(anchors, greatest(i - 7, 1), 8), c -> {match}), false)"
    found = f"if({shown}, null, struct(a.low as low, least(a.at, get(anchors, i + 1).low - 1) as high))"
    return F.expr(f"array_compact(transform(anchors, (a, i) -> {found}))")


def _repeated(steps: Steps, places: DataFrame, hashed: str, name: str, *more: Column) -> DataFrame:
    """The smallest id of every hash that several ids have.

    Stored, so that a join with it can split the places of a very common hash over tasks.
    """
    ids = places.where(F.col(hashed).isNotNull()).groupBy(hashed).agg(
        F.min("id").alias("first_id"), F.max("id").alias("_last"), (F.count("*") > F.count("id")).alias("_nameless"), *more
    )
    return steps.keep(ids.where("first_id < _last or first_id is not null and _nameless").drop("_last", "_nameless"), name).hint("merge")


def _again(passages: DataFrame, min_words: int) -> DataFrame:
    """The passages that repeat one of the same text that ends before they start."""
    places = passages.where("own").groupBy("id", "text_hash", "hash").agg(F.min("at").alias("_first"), F.collect_set("at").alias("_places"))
    return places.select("id", "text_hash", "_first", F.explode("_places").alias("at")).where(F.col("at") >= F.col("_first") + min_words).drop("_first")


def repeated_words(steps: Steps, docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with repeated passages: id, text_hash and cut, which tells of each word up to the last repeat whether to delete it."""
    texts = docs.where(F.length(text) > 0).select(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    later = F.col("id").isNull() | (F.col("id") > F.col("first_id"))

    prints = steps.keep(_anchors(texts, min_words), "fingerprints")
    common = steps.keep(prints.groupBy("hash").count().where("count > 1").select("hash"), "common-fingerprints").hint("merge")
    prints = steps.keep(prints.join(common, "hash", "left_semi"), "fingerprints")
    # Matches at the same distance in the same text differ in their line by what ``at`` does.
    line = F.col("text_hash").bitwiseAND((1 << 62) - 1) + F.col("at")
    first = _repeated(steps, prints, "passage", "matched-passages", F.min_by(line, "id").alias("first_line"))
    anchor = F.struct("at", F.when(later, F.col("first_line") - F.col("at")).alias("line"), "low", "hash")
    sources = prints.join(first, "passage", "left").groupBy("id", "text_hash")
    anchors = steps.keep(sources.agg(F.sort_array(F.collect_set(anchor)).alias("anchors")), "anchors")
    steps.drop("fingerprints", "common-fingerprints", "matched-passages")

    own = F.size(F.array_distinct("anchors.hash")) < F.size(F.array_distinct("anchors.at"))
    ranges = anchors.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), own.alias("own"), _open(min_words).alias("open"))
    near = texts.join(ranges.hint("merge"), F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    passages = steps.keep(_open_passages(near, min_words), "passages")
    repeats = passages.join(_repeated(steps, passages, "hash", "common-passages"), "hash").where(later)
    starts = repeats.select("id", "text_hash", "at").unionByName(_again(passages, min_words))
    # Neighbouring anchors of one match are no further apart than a passage is long, so their passages cover all between them.
    matched = anchors.select("id", "text_hash", F.inline("anchors")).where("line is not null").select("id", "text_hash", "at")
    runs = starts.unionByName(matched).groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("at")).alias("starts"))
    return runs.select("id", "text_hash", _runs(min_words).alias("runs")).select("id", "text_hash", _covered().alias("cut"))


def _runs(min_words: int) -> Column:
    """The stretches of words (first, end) that the passages starting at the words ``starts`` cover; ``end`` is the word behind."""
    firsts = F.filter("starts", lambda s, i: (i == 0) | (s > F.get("starts", i - 1) + min_words))
    lasts = F.filter("starts", lambda s, i: F.coalesce(F.get("starts", i + 1) > s + min_words, F.lit(True)))
    return F.zip_with(firsts, lasts, lambda first, last: F.struct(first.alias("first"), (last + min_words).alias("end")))


def _covered() -> Column:
    """Whether each word up to the end of the last of ``runs`` lies in one."""

    def up_to_end(run: Column, i: Column) -> Column:
        before = run["first"] - F.coalesce(F.get("runs", i - 1)["end"], F.lit(0))
        return F.concat(F.array_repeat(F.lit(False), before), F.array_repeat(F.lit(True), run["end"] - run["first"]))

    return F.flatten(F.transform("runs", up_to_end))


def _without(text: Column, cut: Column) -> Column:
    """The text without the words that ``cut`` marks and the blanks behind them."""
    words = F.regexp_extract_all(text, F.lit(f"(^{_BLANK}+)?{_LETTER}+{_BLANK}*"), F.lit(0))
    return F.array_join(F.zip_with(words, cut, lambda word, gone: F.when(gone, "").otherwise(word)), "")


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the new column removed_words (long).

    A passage is cut if it occurs under a smaller id, or in the same text and ends there before it starts.  So the first
    occurrence of every passage stays; a document that only repeats others ends up with an empty text.  All other texts
    come back unchanged, null and empty ones included.  Different texts under one id are not cut for what they share, nor
    are texts without an id, which otherwise count as the last.  Rows that repeat both id and text get the same result.
    """
    steps = Steps(docs.sparkSession)
    repeats = stored(repeated_words(steps, docs, min_words, key, text), "repeats")
    steps.drop("anchors", "passages", "common-passages")
    repeats = repeats.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("cut").alias("_cut"))
    repeats = repeats.hint("merge")  # they grow with the corpus, so the join takes one way at every size
    joined = docs.join(repeats, docs[key].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text]) == F.col("_hash")), "left")
    left = F.when(F.col("_cut").isNull(), docs[text]).otherwise(_without(docs[text], F.col("_cut"))).alias(text)
    removed = F.when(F.col("_cut").isNull(), 0).otherwise(F.size(F.filter("_cut", lambda gone: gone))).cast("long")
    kept = [c for c in docs.columns if c != "removed_words"]
    return joined.select(*(left if c == text else docs[c] for c in kept), removed.alias("removed_words"))
