"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, source_dir)`` and returns the
documents that it keeps, with the columns of ``documents``; the last returns the packed pieces.
``run`` writes each stage's result as Parquet and reads it again for the next.

Decisions are made by ``doc_id``: rows that repeat an id stay or go together, and rows with a NULL
id pass every filter. NULL texts count as empty; the language stage drops them, as it finds no letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimcraft.llm.byte_bpe import ranks_file
from dimcraft.llm.exact_dedup import exact_duplicates
from dimcraft.llm.language_id import UNKNOWN, fit_ppm, identify_language
from dimcraft.llm.near_duplicates import near_duplicates
from dimcraft.llm.packing import pack, token_pieces
from dimcraft.llm.secret_scan import mask_secrets
from dimcraft.llm.tables import read_table
from dimcraft.sources.tables import new_run_dir

#: Bits a byte from which on no language explains a text better than a choice among all 64 symbols would.
NO_LANGUAGE_BITS = 6.0


def keep_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts without a letter and texts that no known language codes shorter than chance."""
    found = identify_language(docs, fit_ppm(docs))
    rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("bits") >= NO_LANGUAGE_BITS))
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each text."""
    copies = exact_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    copies = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask every secret that isn't an example copied by many sites."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents into pieces and pack them into sequences of 2048 tokens."""
    return pack(token_pieces(docs, ranks_file()))


STAGES = [
    ("language", keep_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages on the table ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
