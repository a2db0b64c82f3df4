"""A training corpus from raw documents: toxic texts out, copies out, test items out, then token ids.

``run`` applies the stages in order, each to what the one before wrote. Run again
with the same folder, it goes on after the last finished stage.

Every stage takes documents with missing or repeated ids, null and empty texts and
any extra columns, and returns an empty table for an empty one. All but the last
return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.bpe import encode_texts
from textlens.llm.decontamination import remove_contamination
from textlens.llm.exact_dedup import exact_duplicates
from textlens.llm.names import unused_name
from textlens.llm.queries import read, tokenizer_file
from textlens.llm.simhash import near_duplicates
from textlens.llm.toxicity import learn_toxicity, toxicity
from textlens.session import scratch_path
from textlens.sources.tables import content_key
from textlens.steps import Steps


def number_rows(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, and the name of the column that holds it.

    Ids may be missing or repeated, so they can't tell rows apart. The numbers
    are read back from the shared folder, as computing them again may deal them
    out differently.
    """
    path, number = scratch_path(spark, "numbered"), unused_name(docs, "row_number")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), number


def keep_rows(numbered: DataFrame, number: str, kept: DataFrame) -> DataFrame:
    """The rows of ``numbered`` whose number is in the only column of ``kept``, without their numbers."""
    return numbered.join(kept.toDF(number), number, "left_semi").drop(number)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, finds more likely ordinary than toxic."""
    model = learn_toxicity(docs, read(spark, sf_dir, "labels"))
    score = unused_name(docs, "toxicity")
    return toxicity(docs, model, output=score).where(F.col(score) < 0.5).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id.

    Exactly one row of a group stays, also if ids are repeated. One without an
    id stays only if no other has one.
    """
    numbered, number = number_rows(spark, docs)
    # Nulls are the smallest values.
    key = F.struct("doc_id", F.col(number).alias("row"))
    found = exact_duplicates(numbered.select(key.alias("key"), "text"), doc_id="key", keep="largest")
    return keep_rows(numbered, number, found.where("kept").select("doc_id.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Exactly one row of a group stays, also if ids are repeated. One without an
    id stays only if no other has one.
    """
    numbered, number = number_rows(spark, docs)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(number).alias("row"))
    groups = near_duplicates(numbered.select(key.alias("key"), "text"), doc_id="key", shingle_words=3, max_distance=2)
    return keep_rows(numbered, number, groups.where("doc_id = component_id").select("doc_id.row"))


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the benchmark's passages; those made up mostly of passages are dropped."""
    clean = remove_contamination(docs, read(spark, sf_dir, "benchmark"), window=10)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (packed unsigned 32-bit integers), their number, and whether they decode again.

    The vocabulary lower-cases, so decoding gives back its pieces rather than the raw text.
    """
    encoded = encode_texts(docs, tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", remove_test_items),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return what the last one wrote.

    Results go to ``folder``. A run that was stopped continues there if it is
    started again and the tables haven't changed. Without a folder a new one in the
    shared folder is used.
    """
    steps = Steps(spark, folder or scratch_path(spark, "pipeline"))
    docs = read(spark, sf_dir, "documents")
    # A new folder holds nothing to continue, so the tables needn't be compared.
    before = [content_key(read(spark, sf_dir, t)) for t in ("documents", "labels", "benchmark")] if folder else []
    for name, stage in STAGES:
        written = steps.table(name.replace(" ", "-"), lambda stage=stage, docs=docs: stage(spark, docs, sf_dir), *before)
        docs, before = steps.read(written), [written]
    return docs
