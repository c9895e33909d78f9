"""A training corpus from raw documents: filter, de-duplicate, mix, tokenise.

Each stage takes (spark, docs, tables folder) and returns the documents it passes on;
its result is written as Parquet and read by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.llm.common import filtered, read, stored
from iotlake.llm.jaccard import similar_documents
from iotlake.llm.mixing import mix_sources
from iotlake.llm.pieces import default_model, encode
from iotlake.llm.quality import keep_good
from iotlake.llm.repeats import remove_repeats


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return keep_good(docs, read(spark, root, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that share most of their five-word shingles, keep the one with the smallest id.

    Exactly one row of each group stays, also where ids repeat or are missing.  ``docs`` are
    read from Parquet, so the place of a row in its file tells it from all others.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    others = similar_documents(docs, place).where("key != first_key").select("key")
    placed = docs.select(F.struct(*docs.columns).alias("record"), place.alias("key"))
    return filtered(placed, stored(others, "near-duplicates"), "key", "left_anti").select("record.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; drop texts of which nothing is left.

    A character of which a cut leaves only some bytes goes too.
    """
    result = remove_repeats(docs)
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("repeat_bytes") > 0, left).otherwise(F.col("text"))
    changed = {"text": text, "n_chars": F.when(F.col("repeat_bytes") > 0, F.length(left).cast("long")).otherwise(F.col("n_chars"))}
    return (result.where((F.col("repeat_bytes") == 0) | (left != ""))
            .select(*(changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns)))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that small sources weigh more."""
    return mix_sources(docs)


def tokenised(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every document."""
    return encode(docs, default_model())


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("tokens", tokenised),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the tables folder ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
