"""Quality rules whose thresholds adapt to each language and source.

Each text is measured (symbols, repeated lines, repeated wording, length of
words). Quantile sketches of the measures are built per language and source and
merged into one per language; a group's thresholds are fences around its usual
texts, and texts outside are rejected. Groups too small to judge take the fences
of their language. Each fence stands a margin off, so that a group of uniformly
clean texts doesn't lose the merely unusual ones. Only the length of words has a
lower fence too: few symbols or repetitions are no fault.

Fixed rules come first: texts of fewer than 50 words, and texts of which over
half the words stand in repeated wording, are rejected whatever their group. A
null text has no words. Null languages and sources are groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import shingle_hashes, spaced, utf8, word_hashes
from cartwheel.session import fresh_dir

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Measures, the ranks between which a group's usual texts lie, and the margin of the fence. Most texts repeat nothing
#: and good ones may repeat some lines, so that only the highest hundredth tells what is usual there.
FENCES = {
    "symbol_share": (0.25, 0.75, 0.02),
    "duplicate_line_share": (0.99, 0.99, 0.25),
    "repeated_share": (0.99, 0.99, 0.25),
    "word_length": (0.25, 0.75, 0.5),
}
#: Distance of a fence, before its margin, from the usual texts, in heights of their range.
FENCE = 3.0
#: Size of the sketches; their ranks are right to about 0.4%.
SKETCH_SIZE = 1000
#: Texts that a group needs for thresholds of its own.
LEAST_TEXTS = 200
SYMBOLS = b"#*$%&|<>"


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines that repeat an earlier one, words in repeated runs of three."""
    data = spaced(text)
    words = word_hashes(data)
    in_words = (len(text) - data.count(b" ")) if data else 0
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in utf8(text).split(b"\n") if line.strip()]
    repeated = np.zeros(len(words), bool)
    if len(words) > 3:
        _, run, times = np.unique(shingle_hashes(words, 3), return_inverse=True, return_counts=True)
        often = times[run] > 1
        for k in range(3):
            repeated[k : k + len(often)] |= often
    return len(words), in_words, symbols, len(lines) - len(set(lines)), int(repeated.sum())


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The measures of every text, with its language and source."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([text_measures(t) for t in batch["text"]], columns=columns, index=batch.index)
            n_lines = batch["text"].map(lambda t: t.count("\n") + 1 if isinstance(t, str) else 0)
            yield pd.concat([batch[["doc_id", "lang", "source"]], found, n_lines.rename("n_lines")], axis=1)

    id_type = docs.schema[id_column].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in [*columns, "n_lines"])
    return docs.select(F.col(id_column).alias("doc_id"), "lang", "source", F.col(text_column).alias("text")).mapInPandas(
        measure, f"doc_id {id_type}, lang string, source string, {counts}"
    )


def with_shares(measures: DataFrame) -> DataFrame:
    """The measures as shares, which don't depend on a text's length."""
    characters, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return measures.withColumns(
        {
            "symbol_share": F.col("n_symbols") / characters,
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeated_share": F.col("n_repeat_words") / words,
            "word_length": F.col("word_chars") / words,
        }
    )


def thresholds(shares: DataFrame) -> DataFrame:
    """The highest accepted value of each measure, and the least length of words, for each language and source."""
    sketches = shares.groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *[F.kll_sketch_agg_double(F.col(m), SKETCH_SIZE).alias(m) for m in FENCES]
    )
    by_lang = sketches.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(F.col(m), SKETCH_SIZE).alias(f"lang_{m}") for m in FENCES]
    )
    limits = []
    for measure, (low_rank, high_rank, margin) in FENCES.items():
        sketch = F.when(F.col("texts") >= LEAST_TEXTS, F.col(measure)).otherwise(F.col(f"lang_{measure}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (low_rank, high_rank))
        distance = FENCE * (high - low) + margin
        limits.append((high + distance).alias(f"most_{measure}"))
        if measure == "word_length":
            limits.append((low - distance).alias("least_word_length"))
    return sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits
    )


def apply_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its measures, whether it fails the fixed rules, and whether it is kept."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "quality_rules")
    measured(docs, id_column, text_column).write.parquet(folder)
    shares = with_shares(spark.read.parquet(folder))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    within = F.col("word_length") >= F.col("least_word_length")
    for measure in FENCES:
        within &= F.col(measure) <= F.col(f"most_{measure}")
    limits = thresholds(shares.where(~failed))
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return shares.join(limits, same_group, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.coalesce(within, F.lit(True))).alias("kept"),
    )
