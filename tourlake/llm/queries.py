"""Text jobs over the corpus tables: each reads its tables whole and returns one row per document, piece or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.llm import exact_dedup as D
from tourlake.llm import html_text as X
from tourlake.llm import language_id as L
from tourlake.llm import mixing as M
from tourlake.llm import ngram_join as N
from tourlake.llm import packing as P
from tourlake.llm import quality as Q
from tourlake.llm import repeated_passages as R
from tourlake.llm import secret_scan as S
from tourlake.llm import token_count as K
from tourlake.llm import toxicity as T
from tourlake.llm import words

#: Trusted texts that the quality model's target is counted from, at most.
TRUSTED_TEXTS = 20_000

#: Tokens that a model's window takes.
TOKEN_LIMIT = 2048


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id, that no model learns labels from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, documents: DataFrame, folder: str) -> T.ToxicityModel:
    """Fit on a bounded choice of labelled documents that are not held out."""
    labels = read(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic").where("toxic in (0, 1)")
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    order, chosen = F.xxhash64("doc_id"), None
    for label in sorted(totals):
        part = labels.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(T.TEXTS_PER_LABEL)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return T.fit_toxicity(documents.select("text", F.lit(None).cast("int").alias("toxic")).limit(0))
    # The limits above bound the labels that are broadcast.
    return T.fit_toxicity(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), totals=totals)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    documents = read(spark, folder, "documents")
    model = toxicity_model(spark, documents, folder)
    return documents.select("doc_id", held_out().alias("held_out"), T.toxicity("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= T.THRESHOLD).cast("int"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read(spark, folder, "documents")
    filters = L.fit_languages(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), L.language("text", filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that an even-sized mix of all sources takes from every document."""
    mixed = M.mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "source", *M.RESULT)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = P.pack(read(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, folder: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every document, and whether they are more than a model's window takes."""
    documents = read(spark, folder, "documents")
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        K.token_count("text", spark).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and the one that stays."""
    return D.mark_duplicates(read(spark, folder, "documents")).select("doc_id", *D.RESULT)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document; labelled good documents are the trusted target."""
    documents = read(spark, folder, "documents")
    trusted = (
        read(spark, folder, "labels").where("quality = 1 and doc_id is not null").select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_TEXTS).withColumn("trusted", F.lit(True))
    )
    # The limit bounds what is broadcast.
    model = Q.fit_likeness(documents.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left"))
    return Q.judge(documents.select("doc_id", "text"), model).drop("text")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a checksum of the secrets of every document."""
    words.prepare_python(spark)
    found = read(spark, folder, "documents").select("doc_id", S.secrets("text").alias("found")).select("doc_id", "found.*")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(plain, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in S.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(joined("plain"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links."""
    return N.link_documents(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return X.extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def new_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier document has."""
    return R.remove_repeated_passages(read(spark, folder, "documents")).drop("kept_text")
