"""Entry points of the corpus operators, of the form ``job(spark, data_dir) -> DataFrame``.

Each applies one operator to its whole table in ``data_dir`` and returns a row per document, page or query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, language_id, line_dedup, mixing, ngram_join, page_text, phrases, quality_model, quality_rules, search, warc
from ledgerline.sources import table_path
from ledgerline.sources.workspace import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return ngram_join.similar_groups(_table(spark, data_dir, "documents"), ngram_join.Similarity(words=4, percent=85))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of the quality rules, with a document's source as its host."""
    return quality_rules.judge(_table(spark, data_dir, "documents"), "source", "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "host_failure_rate"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality scores.  A third of the documents is never learned from, so their scores can be judged."""
    held_out = language_id.held_out(F.col("doc_id"))
    scores = quality_model.score(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").select("doc_id", "quality"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of web pages."""
    return page_text.main_text(_table(spark, data_dir, "pages"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, and digests of the token ids and of the text decoded from them, to compare tokenizer versions."""
    vocabulary = bpe.vocabulary_path()
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    counted = encoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"))
    decoded = bpe.decode(counted, vocabulary, output="decoded")
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that holds half as many words again as the corpus."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return search.top_of_every(_table(spark, data_dir, "embeddings")).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages.  A third of the documents is never learned from."""
    docs = _table(spark, data_dir, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages that repeat earlier text."""
    return line_dedup.without_repeats(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_words")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.top_phrases(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back: size, digest and kind of each record.

    Size and digest of a response are taken from the payload itself, those of a revisit from its record.
    """
    pages = _table(spark, data_dir, "pages")
    path = new_work_dir(spark, "web-archives")
    warc.write_archives(pages, path)
    records = warc.read_archives(spark, path)
    key_type = pages.schema["page_id"].dataType
    return records.select(
        F.col("key").cast(key_type).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(key_type).alias("refers_to"),
    )
