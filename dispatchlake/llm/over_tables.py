"""The operators applied to a folder of Parquet tables.

Each job takes the session and the folder that holds ``documents``, ``labels``,
``pages`` and ``embeddings``, and works on its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake.llm import (bpe, exact_copies, extraction, language, licenses, near_duplicates, packing,
                              quality, repeats, topk, toxicity, vector_codes, whitening)
from dispatchlake.llm.samples import held_out
from dispatchlake.session import sized_broadcast
from dispatchlake.sources.tables import read_table

TOXICITY_FOLDS, TOXICITY_FOLD = 5, 0
LANGUAGE_FOLDS, LANGUAGE_FOLD = 3, 1
#: Labels up to which they are broadcast, so that texts need not be shuffled to them.
BROADCAST_LABELS = 4_000_000


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    docs = read_table(spark, tables_dir, "documents")
    return bpe.encode_and_decode(docs, bpe.tokenizer_json("word_bpe_49k.json"), digests=True)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is toxic, learnt from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    apart = held_out("doc_id", TOXICITY_FOLDS, TOXICITY_FOLD)
    labels = sized_broadcast(labels.where(~apart & F.col("toxic").isNotNull()), BROADCAST_LABELS)
    models = toxicity.train_toxicity(docs.where(~apart).join(labels, "doc_id"))
    return toxicity.rate_toxicity(docs, models).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or granted in each document, with how close their wording is."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs).select("doc_id", "licenses")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return topk.top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    apart = held_out("doc_id", LANGUAGE_FOLDS, LANGUAGE_FOLD)
    network = language.train_languages(docs.where(~apart))
    return language.identify_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", apart.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur elsewhere, as a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, digests=True)


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, bpe.tokenizer_json("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is good enough to stay."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.judge(docs, keep_text=False).select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
        "quality.n_repeat_words", "base_failed", "kept", "good")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every document among near duplicates, and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of all with the same text.

    The older half of the ids is the history, and the newer half arrives."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    middle = docs.agg(F.min("doc_id") / 2 + F.max("doc_id") / 2).first()[0]
    return exact_copies.exact_copies(docs, F.col("doc_id") <= F.lit(middle))


def vector_part_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of every vector's sixteen parts, with the error that they leave."""
    return vector_codes.compress(read_table(spark, tables_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight principal components of every vector, scaled to variance 1."""
    out = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return out.withColumn("deviation", F.col("deviation").try_cast("long"))
