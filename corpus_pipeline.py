"""From a raw document corpus to packed training sequences, in five stages.

Each stage gets what the one before kept.  All but the last return the columns of the
document table: ``doc_id, text, lang, source, n_chars``.  A null or empty text has no
language, so the first stage drops it; later stages take a null text for an empty one.
Without documents, every stage gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.jaccard import link_documents
from smogflow.llm.language import UNKNOWN, default_vocabulary, identify, train
from smogflow.llm.line_dedup import drop_repeated_lines
from smogflow.llm.mixing import words_taken
from smogflow.llm.packing import default_tokenizer, pack
from smogflow.llm.storage import table
from smogflow.session import fresh_dir

LEAST_CERTAIN = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, and set ``lang`` to the one found.

    Where no document has a ``lang`` to learn from, none can be judged and all stay.
    """
    model = train(docs, default_vocabulary())
    if not model.languages:
        return docs
    found = identify(docs, model)
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAIN))
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that earlier documents have; a document of which nothing is left goes."""
    cut = drop_repeated_lines(docs)
    left = (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")
    return cut.where(left).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    first = link_documents(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    The last copy of a source's last document ends where the source reaches its target.
    """
    taken = words_taken(docs).where("taken > 0").select("doc_id", "size", "taken")
    copies = taken.withColumn("_before", F.explode(F.expr("sequence(0L, taken - 1, size)")))
    rows = docs.join(copies.withColumn("_words", F.least("size", F.col("taken") - F.col("_before"))), "doc_id")
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")  # each with the white space before it
    cut = F.array_join(F.slice(words, F.lit(1), F.col("_words").cast("int")), "")
    rows = rows.withColumn("text", F.when(F.col("_words") < F.col("size"), cut).otherwise(F.col("text")))
    return rows.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, packed into training sequences."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_passages),
    ("near copies", keep_one_of_each_group),
    ("source weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table, each written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
