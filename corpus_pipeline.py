"""From raw documents to packed training sequences.

The stages run in the order of ``STAGES``.  Each takes the session, what the
stage before it kept and the folder of tables, and its result is written as
Parquet and read again before the next.  All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake.llm import bpe, language, near_duplicates, packing, quality, repeats
from dispatchlake.session import shared_dir
from dispatchlake.sources.tables import read_table

#: Probability below which a language is not trusted.
LEAST_LANGUAGE_SCORE = 0.35


def _wrapped(docs: DataFrame) -> DataFrame:
    """The text, and the whole document as one column that no operator's own columns can clash with."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc"), "text")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.judge(_wrapped(docs), keep_text=False).where("kept").select("_doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that name no language and are in none that
    can be recognised; where the language was null, the prediction takes its place.

    If no document names a language there is nothing to learn from: every document
    with a letter stays, and its language stays null.
    """
    network = language.train_languages(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = F.col("_doc.lang").isNotNull() | (F.col("score") >= LEAST_LANGUAGE_SCORE)
    # The text goes to the workers once, so it is no part of the document meanwhile.
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("_doc")
    rated = language.identify_languages(docs.select(rest, "text"), network).where(
        (F.col("lang_pred") != "und") & known)
    lang = F.coalesce("_doc.lang", "lang_pred")
    doc = F.col("_doc").withField("lang", lang).withField("text", F.col("text")).alias("_doc")
    return rated.select(doc).select(*(F.col(f"_doc.`{c}`") for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    numbered = _wrapped(docs).withColumn("row", F.monotonically_increasing_id())
    others = near_duplicates.near_duplicates(numbered, id_col="row").where("row <> class_id")
    return numbered.join(others.select("row"), "row", "left_anti").select("_doc.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents left without text go."""
    cut = repeats.remove_repeats(_wrapped(docs))
    # A cut can leave part of a character, which goes too.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    doc = F.col("_doc").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return cut.select(doc.alias("_doc")).where(F.trim("_doc.text") != "").select("_doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs, bpe.tokenizer_json("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("language identification", keep_known_languages),
    ("near-duplicate join", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the place of every piece in its sequence."""
    folder = shared_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
