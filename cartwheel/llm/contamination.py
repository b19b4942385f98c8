"""Passages of benchmarks inside training documents, found by spaced-seed hashing.

A spaced seed is a fixed mask over consecutive words: it hashes the words at its
marked positions and ignores the others, so that a passage with words replaced
still agrees wherever the replaced words fall on ignored positions. Documents
and benchmark items are joined on these hashes. Every hit is then verified: the
words around it are laid beside the item's, and an overlap is a stretch in
which nearly all of them agree.

An item shorter than the shortest overlap is found wherever a document holds it
whole and word for word, by a hash of all its words; this goes for an item of a
single common word too. A null or empty text has no overlap. Repeated document
rows are reported once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import alphanumeric_lower, mix, word_hashes
from cartwheel.session import fresh_dir

#: Positions that each seed compares, within a run of words as long as the seed. Together they hit every shortest overlap
#: with two words replaced wherever these stand, and 94% of those with three, the most that an overlap may have.
SEEDS = ("1110111", "110010111", "101011011", "1100110101", "1110100011")
#: Shortest overlap, in words, and how many words of any such run must agree.
SHORTEST_OVERLAP = 12
LEAST_AGREEING = 9
#: Words kept on each side of a document's hits for their verification.
CONTEXT = 32
#: Size of the filter of item hashes, in bits: 4 MB, however many items there are.
FILTER_BITS = 25


def item_seeds(n_words: int) -> tuple[str, ...]:
    """The seeds that find an item of this length: for a short one, a seed that marks all its words."""
    return ("1" * n_words,) if 0 < n_words < SHORTEST_OVERLAP else SEEDS


def seed_hashes(words: np.ndarray, seeds: tuple[str, ...] = SEEDS) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every place of every seed."""
    places, hashes = [], []
    for seed in seeds:
        last = max(len(words) - len(seed) + 1, 0)
        found = np.full(last, int(seed, 2), np.uint64)
        for k, marked in enumerate(seed):
            if marked == "1" and last:
                found = found * np.uint64(0x9E3779B97F4A7C15) + words[k : k + last]
        places.append(np.arange(last))
        hashes.append(mix(found))
    return np.concatenate(places), np.concatenate(hashes)


def overlapping_stretches(same: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each stretch covered by runs in which enough words agree."""
    if len(same) < SHORTEST_OVERLAP:
        return []
    sums = np.concatenate([[0], np.cumsum(same)])
    good = np.flatnonzero(sums[SHORTEST_OVERLAP:] - sums[:-SHORTEST_OVERLAP] >= LEAST_AGREEING)
    if not len(good):
        return []
    breaks = np.flatnonzero(np.diff(good) > SHORTEST_OVERLAP) + 1
    stretches = []
    for run in np.split(good, breaks):
        agreeing = np.flatnonzero(same[run[0] : run[-1] + SHORTEST_OVERLAP]) + run[0]
        stretches.append((int(agreeing[0]), int(agreeing[-1]) + 1))
    return stretches


def _slots(seed: Column) -> list[Column]:
    """The two filter slots of a seed hash: its first and its next FILTER_BITS bits."""
    return [
        F.shiftrightunsigned(seed, 64 - FILTER_BITS),
        F.shiftrightunsigned(F.shiftleft(seed, FILTER_BITS), 64 - FILTER_BITS),
    ]


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """One bit per slot, set if a seed hash of an item falls there. Its size doesn't depend on the items."""
    slots = seeds.select(F.explode(F.array(*_slots(F.col("seed")))).alias("slot"))
    filled = (
        slots.groupBy(F.shiftright("slot", 3).alias("byte"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(slot & 7 as int))")).alias("bits"))
        .toPandas()
    )
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bits[filled["byte"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.uint8)
    return bits


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indices of the hashes whose two slots are both set."""
    passing = np.arange(len(hashes))
    for skipped in (0, FILTER_BITS):
        slots = (hashes[passing] << np.uint64(skipped)) >> np.uint64(64 - FILTER_BITS)
        passing = passing[(bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    return passing


def _item_words(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The words of every item, and all its seed hashes."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"], batch["text"], strict=True):
                words = word_hashes(alphanumeric_lower(text))
                places, hashes = seed_hashes(words, item_seeds(len(words)))
                rows.append((item_id, words.tobytes(), hashes.view(np.int64), places.astype(np.int32)))
            yield pd.DataFrame(rows, columns=["item_id", "item_words", "seeds", "places"])

    id_type = items.schema[id_column].dataType.simpleString()
    return items.select(F.col(id_column).alias("item_id"), F.col(text_column).alias("text")).mapInPandas(
        read, f"item_id {id_type}, item_words binary, seeds array<long>, places array<int>"
    )


def _document_regions(
    docs: DataFrame, id_column: str, text_column: str, bits: np.ndarray, seeds: tuple[str, ...]
) -> DataFrame:
    """The parts of documents with seed hashes that may be an item's, and those hashes."""
    shared_bits = docs.sparkSession.sparkContext.broadcast(bits)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = word_hashes(alphanumeric_lower(text))
                places, hashes = seed_hashes(words, seeds)
                hits = _passes(shared_bits.value, hashes)
                hits = hits[np.argsort(places[hits], kind="stable")]
                breaks = np.flatnonzero(np.diff(places[hits]) > CONTEXT) + 1
                for own in np.split(hits, breaks) if len(hits) else ():
                    start = max(int(places[own[0]]) - CONTEXT, 0)
                    region = words[start : int(places[own[-1]]) + 2 * CONTEXT]
                    rows.append(
                        (doc_id, start, region.tobytes(), hashes[own].view(np.int64), places[own].astype(np.int32))
                    )
            yield pd.DataFrame(rows, columns=["doc_id", "region", "doc_words", "seeds", "places"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInPandas(
        search, f"doc_id {id_type}, region int, doc_words binary, seeds array<long>, places array<int>"
    )


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per overlap: document, item, and where and how long the overlap is, in words."""
    spark = docs.sparkSession
    item_words = _item_words(items, item_id_column, item_text_column)
    seed_rows = item_words.select("item_id", F.arrays_zip("seeds", "places").alias("hits")).select(
        "item_id", F.inline("hits").alias("seed", "item_at")
    )
    lengths = item_words.select((F.length("item_words") / 8).cast("int").alias("n")).distinct()
    short = [r.n for r in lengths.where(F.col("n").between(1, SHORTEST_OVERLAP - 1)).collect()]
    seeds = SEEDS + tuple(seed for n in sorted(short) for seed in item_seeds(n))
    folder = fresh_dir(spark, "document_regions")
    _document_regions(docs, id_column, text_column, _seed_filter(seed_rows), seeds).write.parquet(folder)
    regions = spark.read.parquet(folder)
    aligned = (
        regions.select("doc_id", "region", F.arrays_zip("seeds", "places").alias("hits"))
        .select("doc_id", "region", F.inline("hits").alias("seed", "doc_at"))
        .join(seed_rows, "seed")
        .select("doc_id", "region", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .distinct()
    )

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for pair in batch.itertuples(index=False):
                doc, item = np.frombuffer(pair.doc_words, np.uint64), np.frombuffer(pair.item_words, np.uint64)
                first = max(pair.region, pair.shift)  # in the document, where both have words
                end = min(pair.region + len(doc), pair.shift + len(item))
                same = doc[first - pair.region : end - pair.region] == item[first - pair.shift : end - pair.shift]
                if len(item) < SHORTEST_OVERLAP:
                    stretches = [(0, len(item))] if len(same) == len(item) and same.all() else []
                else:
                    stretches = overlapping_stretches(same)
                for start, stop in stretches:
                    agreeing = int(same[start:stop].sum())
                    found.append(
                        (pair.doc_id, pair.item_id, first + start, stop - start, first + start - pair.shift, agreeing)
                    )
            yield pd.DataFrame(
                found, columns=["doc_id", "item_id", "first_word", "n_words", "item_first_word", "n_agreeing"]
            )

    id_type, item_type = (f.dataType.simpleString() for f in (regions.schema["doc_id"], item_words.schema["item_id"]))
    return (
        aligned.join(regions.select("doc_id", "region", "doc_words"), ["doc_id", "region"])
        .join(item_words.select("item_id", "item_words"), "item_id")
        .mapInPandas(
            verify,
            f"doc_id {id_type}, item_id {item_type}, first_word long, n_words long, item_first_word long, "
            "n_agreeing long",
        )
        .distinct()
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents without any passage of a benchmark item, with all their columns.

    Each row is judged by its own text, whatever its id: ids may be null or shared by different texts.
    """
    keyed = docs.withColumn("_text_key", F.md5(F.col(text_column)))
    overlaps = find_overlaps(keyed, items, "_text_key", text_column).select(F.col("doc_id").alias("_text_key"))
    return keyed.join(overlaps.distinct(), "_text_key", "left_anti").drop("_text_key")
