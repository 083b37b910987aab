"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept, as stored Parquet,
and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm import exact_dedup, mixing, ngram_join, packing, toxicity
from tourlake.llm.queries import read, toxicity_model
from tourlake.session import materialize

#: Columns that the stages work with. The others travel as one, so that none clashes with a result of a stage.
USED = ("doc_id", "text", "source")

#: Words whose ids a worker process keeps while packing; it also holds what earlier stages left in it.
REMEMBERED_WORDS = 150_000


def carried(docs: DataFrame) -> DataFrame:
    others = [c for c in docs.columns if c not in USED]
    return docs.select(*(c for c in docs.columns if c in USED), F.struct(*others).alias("__others")) if others else docs


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(c) if c in USED else F.col("__others")[c].alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity_model(spark, docs, sf_dir)
    return docs.where(toxicity.toxicity("text", model) < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return restored(exact_dedup.mark_duplicates(carried(docs)).where("kept"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources want them."""
    return restored(mixing.repeat_documents(mixing.mix_sources(carried(docs))), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack(docs, remembered=REMEMBERED_WORDS)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it.

    Null texts count as empty. Repeated rows are copies of each other, of which one stays. An empty
    table gives an empty result.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
