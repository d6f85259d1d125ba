"""From raw documents to token ids: filter, remove repeats, mix sources, tokenize.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` over all rows its predecessor kept.  All but the last
return the columns of the documents table.  ``run`` applies them in order and stores the result of each before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, line_dedup, mixing, ngram_join, quality_rules
from ledgerline.llm.tables import stored
from ledgerline.sources import table_path


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    verdicts = quality_rules.judge(docs, "source", "doc_id").where("not kept").select("doc_id").distinct()
    return docs.join(verdicts, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that repeat earlier text; a document that only repeats others stays, with an empty text."""
    cut = line_dedup.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document of smallest id of each group of near duplicates."""
    groups = ngram_join.similar_groups(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or drops documents so that the sources meet their target weights."""
    return mixing.repeated(docs, mixing.mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of texts."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.vocabulary_path())


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", cut_repeats),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources", mix_sources),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, data_dir)
