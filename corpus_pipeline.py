"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, in
the same columns; the last returns where each piece of a document lies in the
packed sequences.  ``run`` applies them all to the table ``documents``.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm.decontamination import leaked_items
from orderhouse.llm.language_id import UNDETERMINED, identify, train
from orderhouse.llm.packing import pack_documents
from orderhouse.llm.personal_data import mask_personal_data
from orderhouse.llm.similar_sets import similar_classes
from orderhouse.operators.membership import without
from orderhouse.sources.store import checkpoint_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language; fill in labels that are missing."""
    found = identify(docs, train(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def _with_own_ids(docs: DataFrame) -> DataFrame:
    """Add ``_row``: the document's id, or a number of its own if another text
    has the same id."""
    content = F.xxhash64("text")
    shared = (
        docs.where("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min(content).alias("_low"), F.max(content).alias("_high"))
        .where("_low <> _high")
        .select("doc_id", "_low")
    )
    if shared.isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))  # above usual ids
    row = F.when(content != F.col("_low"), own).otherwise(F.col("doc_id").cast("long"))
    return docs.join(shared, "doc_id", "left").select(*docs.columns, row.alias("_row"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates,
    once if its row is repeated.  Different texts with one id are different
    documents.  Rows without an id stay."""
    rows = _with_own_ids(docs)
    classes = similar_classes(rows.select(F.col("_row").alias("doc_id"), "text"), width=5, percent=80).withColumnRenamed("doc_id", "_row")
    copies = classes.where("_row <> component_id").select("_row").distinct()
    repeated = classes.groupBy("_row").count().where("count > 1 and _row is not null").select("_row")
    left = without(rows, copies, "_row")
    if repeated.isEmpty():
        return left.select(*docs.columns)
    again = left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
    return left.join(repeated, "_row", "left_anti").select(*docs.columns).unionByName(again)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _with_own_ids(docs)
    leaks = leaked_items(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return without(rows, leaks.select(F.col("doc_id").alias("_row")).distinct(), "_row").select(*docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by placeholders."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of equal length."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed corpus.  Each stage's result is written to the shared
    checkpoint folder, read by the next, and removed at the end."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    packed = docs.checkpoint()
    store, path = fs.FileSystem.from_uri(folder)
    store.delete_dir(path)
    return packed
