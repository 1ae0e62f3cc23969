"""From raw documents to packed training sequences, in five stages.

``STAGES`` names the stages in order.  Each takes (spark, docs, folder of tables)
and returns the documents it keeps; the last returns packed pieces.  ``run`` writes
each stage's result to shared storage before the next one reads it, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockface.llm.common import documents, prepare, stored
from blockface.llm.decontamination import without_benchmarks
from blockface.llm.packing import pack, vocabulary_path
from blockface.llm.repeats import without_repeats
from blockface.llm.similarity import without_near_copies
from blockface.llm.toxicity import without_toxic


def toxicity(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the grammar learned from the labels rejects."""
    return without_toxic(prepare(spark), docs, base_dir)


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    prepare(spark)
    return without_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of over 50 words that still occur more than once."""
    prepare(spark)
    return without_repeats(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return without_benchmarks(prepare(spark), docs, base_dir)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    prepare(spark)
    return pack(docs, vocabulary_path())


STAGES = [
    ("toxicity", toxicity),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("benchmarks", benchmarks),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
