"""Reports over the corpus tables, one function ``(spark, tables_dir) -> DataFrame`` for each operator.

Operators return whole texts, token ids and spans; the reports reduce these to
counts and digests that are quick to store and compare.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm.bpe import encode_texts
from textlens.llm.chat import format_conversations, parse_formatted, trained_text
from textlens.llm.decontamination import find_contamination
from textlens.llm.exact_dedup import exact_duplicates
from textlens.llm.html_text import main_text
from textlens.llm.language_id import identify_languages, learn_languages
from textlens.llm.licenses import license_notices
from textlens.llm.personal_data import personal_data
from textlens.llm.simhash import near_duplicates
from textlens.llm.token_counts import section_tokens
from textlens.llm.toxicity import learn_toxicity, toxicity
from textlens.llm.vector_codes import encode_vectors, learn_codebooks
from textlens.llm.word_runs import repeated_phrases
from textlens.session import materialize
from textlens.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the ids that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer_file("word_bpe_49k.json", tokenizers))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays: the one with the largest id."""
    return exact_duplicates(read(spark, tables_dir, "documents"), keep="largest")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of 3 words, at most 2 differing bits."""
    found = near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Turns and trained text of every conversation, read back from its formatted form."""
    formatted = format_conversations(turns).withColumn("turns", parse_formatted(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t.getField("role"), F.lit("\n"), t.getField("text"), F.lit("\n")))
    return formatted.withColumn("trained", trained_text(F.col("segments"))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents of which a fifth is held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read(spark, tables_dir, "labels").where(~held_out(5, 0)))
    return toxicity(docs, model).select(
        "doc_id",
        held_out(5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from documents with a known language of which a quarter is held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(4, 2)))
    found = identify_languages(docs.drop("lang"), model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a run of ten words (or a whole shorter item) of the benchmark."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read(spark, tables_dir, "benchmark"), window=10)
    return found.select("doc_id", "found.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def section_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every section of every document, each document encoded once."""
    return section_tokens(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts and whatever else a site repeats around it."""
    found = main_text(read(spark, tables_dir, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document: how many, the licenses named, and where each starts."""
    found = license_notices(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_sort(F.array_distinct("notices.license")).alias("licenses"),
        F.col("notices.start").alias("starts"),
    )


def repeated_phrase_report(docs: DataFrame) -> DataFrame:
    """Phrases that a text repeats over twelve words or more: how many, the longest, and digests of all and of the text without them."""
    found = repeated_phrases(docs, least=12)
    # Of the longest runs the first one, of those the one with the shortest period.
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r.alias("run")))
    longest = F.array_min(order)["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of what can be told without a cue in the text."""
    found = personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))
    basic = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*basic)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight codebook entries, with the error made, its sum for each label and a digest of the codebooks."""
    vectors = read(spark, tables_dir, "embeddings")
    books = learn_codebooks(vectors, parts=8, entries=16, rounds=6)
    numbers = ",".join(str(n) for entries in books.entries for n in entries.ravel().tolist())
    # Both the rows and the sums come from here.
    coded = materialize(encode_vectors(vectors, books).select("vec_id", "label", "code", "error"))
    sums = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
