"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the documents that the one before it kept.  All stages but the last return the
columns of `documents`, so stages can be run one by one on stored tables, or all with `run`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.decontaminate import drop_leaks
from contrail.llm.mixing import mix_sources
from contrail.llm.ngram_join import link_documents
from contrail.llm.token_files import token_digest
from contrail.llm.toxicity import learned_toxicity, score_texts
from contrail.session import new_work_dir
from contrail.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity under 0.5, by the model of the labelled documents in `folder`.

    Null and empty texts are kept.
    """
    return score_texts(docs, learned_toxicity(spark, folder)).where("toxicity < 0.5").drop("toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies (five-word shingles, Jaccard similarity from 0.8).

    Documents are told apart by a hash of id and text, so null and repeated ids are safe; of rows
    with the same id and text one stays.  Texts without words are no copies of each other.
    """
    row = F.xxhash64("doc_id", "text")
    groups = link_documents(docs.select(row.alias("row"), "text"), "row")
    copies = groups.where("row != component_id").select("row").distinct()
    return docs.withColumn("row", row).join(copies, "row", "left_anti").dropDuplicates(["row"]).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark table."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many words as before, with large sources cut and small ones repeated up to twice."""
    return mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, and a digest of each document read back from them."""
    return token_digest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_text", drop_benchmark_text),
    ("source_mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`; each result is stored and read by the next stage."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return STAGES[-1][1](spark, docs, folder)
