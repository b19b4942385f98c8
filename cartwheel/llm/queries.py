"""The operators of this package applied to whole tables of a folder, each as a function of session and folder.

The tables are Parquet: ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (
    contamination,
    language,
    licenses,
    line_quality,
    main_text,
    near_duplicates,
    packing,
    pieces,
    quality_rules,
    token_counts,
    toxicity,
)
from cartwheel.llm.sampling import in_fold
from cartwheel.llm.workers import prepare_workers
from cartwheel.session import fresh_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare_workers(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences, with a checksum of each piece."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each document, over shingles of two words."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"), shingle_words=2)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, by a model that hasn't seen a quarter of them."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = toxicity.fit_toxicity_model(docs, labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that hasn't seen a third of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = language.fit_language_model(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.predicted_language(model, F.col("text")).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a benchmark item that a document holds, word for word or nearly so."""
    return contamination.find_overlaps(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, in a new store that follows a table's changes.

    The documents come in three loads, first counted with an end token each and then revised to their text alone. One
    load is taken out and put back. Every batch is committed again, as after a restart. The totals equal a full count.
    """
    folder = fresh_dir(spark, "token_counts")
    token_counts.insertions(_table(spark, tables_dir, "documents")).write.parquet(folder)
    counted, with_end = spark.read.parquet(folder), F.col("tokens") + 1
    loads = [counted.where(F.col("tokens") % 3 == k) for k in range(3)]
    batches = {f"load-{k}": load.withColumn("tokens", with_end) for k, load in enumerate(loads)}
    for k, load in enumerate(loads):
        batches[f"revision-{k}"] = load.withColumns({"change": F.lit("revise"), "previous_tokens": with_end})
    batches |= {"removal": loads[0].withColumn("change", F.lit("delete")), "return": loads[0]}
    totals = token_counts.TokenTotals(spark, fresh_dir(spark, "token_totals"))
    for name, changes in [*batches.items(), *batches.items()]:
        totals.commit(name, changes)
    return totals.read()


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or grants."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and their verdict."""
    return quality_rules.apply_rules(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, by a model that hasn't seen a third of them."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = line_quality.fit_quality_model(docs, labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), line_quality.quality_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page, and its length."""
    texts = main_text.extract_main_text(_table(spark, tables_dir, "pages"), main_text.train())
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sentence pieces each document has, and checksums of their ids and of the text decoded from them."""
    encoded = pieces.encode_documents(_table(spark, tables_dir, "documents"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(pieces.decoded_text(F.col("ids")), 256).alias("decoded_sha256"),
    )
