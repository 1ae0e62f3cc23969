"""Helpers shared by the corpus operators: stored steps, documents, bounded samples and word caches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from blockface.session import work_dir
from blockface.sources.tables import read_table

# Rows per Arrow batch; a batch of very long texts stays small enough for a Python worker.
BATCH_ROWS = 1000
# Most keys that are sent to every task; beyond it the same join runs as a shuffle.
BROADCAST_KEYS = 1_000_000


def prepare(spark: SparkSession) -> SparkSession:
    """Small Arrow batches, and joins that adaptive execution may split."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint storage, and read back.

    The written table cuts the lineage: a lost executor costs a reread, not a rerun.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str = "row") -> DataFrame:
    """``docs`` with a number that stays with each row however often they are read.

    Whole doc_ids that occur once are such numbers already.  Otherwise the rows are numbered
    and written once to shared storage: numbers made at each scan could shift between scans,
    as the splits of the files depend on the executors present.
    """
    if isinstance(docs.schema["doc_id"].dataType, LongType):
        ids = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
        if ids.where("doc_id is null or rows > 1").isEmpty():
            return docs.withColumn(name, F.col("doc_id"))
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(prepare(spark), base_dir, "documents")


def with_fields(schema: StructType, more: str = "") -> StructType:
    """``schema`` with every column nullable, followed by the columns ``more`` in DDL form."""
    fields = [StructField(f.name, f.dataType) for f in schema]
    return StructType([*fields, *(StructType.fromDDL(more) if more else [])])


def keep_keys(df: DataFrame, keys: DataFrame, on: str | list[str], how: str = "left_semi") -> DataFrame:
    """``df`` joined with ``keys``, a stored table; an inner join repeats rows whose ``on`` it has several times.

    The keys are sent to every task only if they are few; otherwise both sides are shuffled.
    """
    few = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if few else keys, on, how)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, train: Column, most: int
) -> DataFrame:
    """``text`` and ``y`` of at most ``most`` labelled rows for which ``train`` holds.

    The rows with the smallest hashes of their id are taken, so the choice is the
    same in every run.  Rows without a text, an id or a label teach nothing.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & train)
        .select("doc_id", F.col(label).cast("int").alias("y"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "y")
        .limit(most)
    )
    return docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(
        F.broadcast(chosen), "doc_id"
    ).select("doc_id", "text", "y")


def in_one_task(sample: DataFrame) -> DataFrame:
    """The rows of a bounded ``sample`` (text, y) in one task, always in the same order.

    Only the sample itself is moved; finding it stays the work of many tasks.
    """
    return sample.select("text", "y").repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "y")


class WordCache(dict):
    """Value of each raw word, computed when the word is first met."""

    def __init__(self, value: Callable[[str], object], most: int = 400_000):
        super().__init__()
        self._value, self._most = value, most

    def __missing__(self, word):
        if len(self) >= self._most:
            self.clear()
        found = self[word] = self._value(word)
        return found


def visible_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for.

    Printable bytes are written as themselves, the others as code points from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
