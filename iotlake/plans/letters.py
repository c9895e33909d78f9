"""Letter rows (``charas``, ``num``, ``tasknum``, all text): grouped counts,
weighted averages, a changelog and the registered user functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iotlake.functions import jsonpaths as J
from iotlake.functions.udfs import register_selavg, register_setstr, register_tuple2str
from iotlake.operators.aggregates import counts_changelog, key_counts, weighted_avg
from iotlake.session import job_dir
from iotlake.streaming.runner import write_updates
from iotlake.tables import table

A_AND_Z = ("A", "Z")


def a_z_counts(letters: DataFrame) -> DataFrame:
    """For ``A`` and ``Z``: non-NULL ``num`` count and distinct ``tasknum`` count."""
    return key_counts(letters.where(F.col("charas").isin(*A_AND_Z)), ["charas"], "num",
                      "tasknum", "num_count", "tasknum_distinct")


def a_z_counts_changelog(letters: DataFrame, base: str) -> DataFrame:
    """The A-and-Z counts of a stream of letters as a changelog.

    State and updates are kept below ``base``; a later run with the same folder goes
    on where the last one ended.
    """
    counts = (letters.where(F.col("charas").isin(*A_AND_Z)).groupBy("charas", "tasknum")
                     .agg(F.count("num").alias("num")))
    write_updates(counts, f"{base}/updates", f"{base}/_checkpoint").awaitTermination()
    return counts_changelog(letters.sparkSession.read.parquet(f"{base}/updates"), ["charas"], "num", "tasknum",
                            "num_count", "tasknum_distinct")


def with_task_id(df: DataFrame, name: str = "task_id") -> DataFrame:
    """Tag each row with the index of the task processing it, as text."""
    return df.withColumn(name, F.spark_partition_id().cast("string"))


def weighted_average_by(spark: SparkSession, letters: DataFrame, spread: int = 64) -> DataFrame:
    """``selavg(num, tasknum)`` per letter, called by name from SQL.

    Rows are first summed per (letter, spread bucket, sign of weight) with
    built-in aggregates, and ``selavg`` then combines those partial means with
    their weights, which gives the same Σ(v×w)/Σw while no task ever holds all
    rows of a busy letter.  Grouping by the weight's sign keeps a zero partial
    weight from hiding a non-zero partial sum.
    """
    register_selavg(spark)
    v = J.as_double(F.col("num"))
    w = J.as_long(F.col("tasknum"))
    ok = v.isNotNull() & w.isNotNull()
    parts = (letters.where(F.col("charas").isNotNull())
                    .withColumn("_v", F.when(ok, v)).withColumn("_w", F.when(ok, w))
                    .groupBy("charas", F.pmod(F.xxhash64("num", "tasknum"), F.lit(spread)).alias("_b"),
                             F.signum("_w").alias("_sign"))
                    .agg(F.sum(F.col("_v") * F.col("_w")).alias("_vw"), F.sum("_w").alias("_sw")))
    parts.createOrReplaceTempView("letter_weight_parts")
    return spark.sql(
        "SELECT charas, selavg(try_divide(_vw, _sw), _sw) AS avgvalue "
        "FROM letter_weight_parts GROUP BY charas")


# ------------------------------------------------------------------ jobs

def _letters(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "task_letters")


def letters_a_z_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-null numbers and distinct task indexes for letters A and Z."""
    return a_z_counts(_letters(spark, root))


def letters_counts_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The A-and-Z counts as a changelog while the letters stream in."""
    return a_z_counts_changelog(table(spark, root, "task_letters", streaming=True), job_dir(spark, "letter_counts"))


def letters_next_char_lateral(spark: SparkSession, root: str) -> DataFrame:
    """Each letter row joined laterally to the ``tuple2str`` table function."""
    register_tuple2str(spark)
    _letters(spark, root).createOrReplaceTempView("task_letters")
    return spark.sql("SELECT t.charas, f.newStr FROM task_letters AS t, "
                     "LATERAL tuple2str(t.charas) AS f")


def letters_weighted_average(spark: SparkSession, root: str) -> DataFrame:
    """Global mean of num weighted by the task index."""
    return _letters(spark, root).agg(weighted_avg(F.col("num"), F.col("tasknum")).alias("avgvalue"))


def letters_weighted_average_by_char(spark: SparkSession, root: str) -> DataFrame:
    """The registered ``selavg`` aggregate per letter."""
    return weighted_average_by(spark, _letters(spark, root))


def letters_suffix(spark: SparkSession, root: str) -> DataFrame:
    """The registered ``setstr`` function applied to every letter."""
    register_setstr(spark)
    _letters(spark, root).createOrReplaceTempView("task_letters")
    return spark.sql("SELECT charas, setstr(charas) AS suffixed FROM task_letters")


def letters_task_tag(spark: SparkSession, root: str) -> DataFrame:
    """Letter rows tagged with the processing task's index."""
    return with_task_id(_letters(spark, root))
