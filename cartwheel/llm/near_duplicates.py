"""Near-duplicate documents: MinHash signatures joined within a signature distance, confirmed on whole shingle sets.

Every text has a signature of SIGNATURE min-hashes, each cut to 16 bits. Two
texts as similar as the threshold agree on most positions, and all pairs that
differ in at most ``2 * CHUNKS - 1`` positions are found: split into CHUNKS
chunks, such a pair has a chunk with at most one differing position, so each
signature is filed once for every position of every chunk, leaving that
position out. Pairs this near are then compared on their full shingle sets.

Texts with equal sets count as one throughout. Texts filed together are
compared in blocks by the smallest of them, so that neither a frequent key nor
a large group of copies reaches one task whole, and each comparison hands on
only as many links as connect its texts.

A null, empty or blank text has no shingles and is linked with nothing. A null
id is a document of its own class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import mix, shingle_hashes, spaced_lower, word_hashes
from cartwheel.session import fresh_dir

#: Words in a shingle, and the least similarity (Jaccard) of linked documents, in per cent.
SHINGLE_WORDS = 5
SIMILARITY = 80
#: Chunks of a signature, and positions in a chunk.
CHUNKS, CHUNK = 10, 4
SIGNATURE = CHUNKS * CHUNK
MOST_DIFFERING = 2 * CHUNKS - 1
#: Texts of a group that are compared at once.
BLOCK = 256
#: Shingles that a comparison lays side by side at once.
_COLUMNS = 4096
_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, SIGNATURE, dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """The text's distinct shingles, as sorted hashes."""
    return np.unique(shingle_hashes(word_hashes(spaced_lower(text)), shingle_words))


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each multiplier, 16 bits of the smallest product."""
    smallest = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        part = shingles[start : start + 1024]
        np.minimum(smallest, (part[None, :] * _MULTIPLIERS[:, None]).min(1), out=smallest)
    return (mix(smallest) >> np.uint64(48)).astype(np.uint16)


def _with_signatures(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                shingles = shingle_set(text, shingle_words)
                if len(shingles):
                    own = xxhash.xxh3_128_digest(shingles.tobytes()), signature(shingles).tobytes()
                else:
                    own = None, None
                rows.append((doc_id, len(shingles), *own))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "signature"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInPandas(
        read, f"doc_id {id_type}, n_shingles long, set_id binary, signature binary"
    )


def _filing_keys(signature_column: Column) -> Column:
    """A key for every chunk and every position left out of it."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK):
            kept = [chunk * CHUNK + k for k in range(CHUNK) if k != left_out]
            parts = [F.substring(signature_column, 2 * k + 1, 2) for k in kept]
            keys.append(F.xxhash64(F.lit(chunk * CHUNK + left_out), *parts))
    return F.array(*keys)


def _meetings(texts: DataFrame) -> DataFrame:
    """Who has to be compared with whom: texts by ``host``, the smallest id filed under a key of theirs.

    Large companies are cut into blocks; each pair of blocks is one meeting (``left``, ``right``).
    """
    filed = texts.select("id", F.explode(_filing_keys(F.col("signature"))).alias("key"))
    hosts = filed.groupBy("key").agg(F.min("id").alias("host"), F.max("id").alias("last")).where("host < last")
    guests = filed.join(hosts.select("key", "host"), "key").select("host", "id").distinct()
    return _in_blocks(guests)


def _in_blocks(guests: DataFrame) -> DataFrame:
    sizes = guests.groupBy("host").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = guests.join(sizes, "host").withColumn("own", F.expr("CAST(pmod(xxhash64(id), blocks) AS int)"))
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return other.select(
        "host", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", "id"
    )


def _each_meeting(meetings: DataFrame, compare: Callable, content: str, schema: str) -> DataFrame:
    """Apply ``compare(ids, is_left, contents)`` to every meeting; many small ones share a task."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rest[["host", "left", "right"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
            if len(starts) > 1:
                yield from _compared(rest.iloc[: starts[-1]], starts)
                rest = rest.iloc[starts[-1] :].reset_index(drop=True)
        if rest is not None and len(rest):
            keys = rest[["host", "left", "right"]].to_numpy()
            yield from _compared(rest, np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1), True]))

    def _compared(rows: pd.DataFrame, bounds: np.ndarray) -> Iterator[pd.DataFrame]:
        ids, contents = rows["id"].to_numpy(), rows[content].to_numpy()
        side = (rows["own"] == rows["left"]).to_numpy()
        within = (rows["left"] == rows["right"]).to_numpy()
        found = [
            compare(ids[a:b], None if within[a] else side[a:b], contents[a:b])
            for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            if b - a > 1
        ]
        found = [f for f in found if len(f)]
        if found:
            yield pd.concat(found, ignore_index=True)

    return (
        meetings.repartition("host", "left", "right")
        .sortWithinPartitions("host", "left", "right")
        .mapInPandas(read, schema)
    )


def _near_signatures(ids: np.ndarray, is_left: np.ndarray | None, signatures: np.ndarray) -> pd.DataFrame:
    """The texts that have another within the signature distance."""
    table = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(ids), SIGNATURE)
    near = np.zeros((len(ids), len(ids)), np.uint8)
    for k in range(SIGNATURE):
        near += table[:, None, k] == table[None, :, k]
    near = near >= SIGNATURE - MOST_DIFFERING
    np.fill_diagonal(near, False)
    if is_left is not None:
        near &= is_left[:, None] != is_left[None, :]
    return pd.DataFrame({"id": ids[near.any(1)]})


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each pair of sets shares."""
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)  # exact up to 2**24
    total = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, len(values), _COLUMNS):
        a, b = np.searchsorted(columns, [first, first + _COLUMNS])
        part = np.zeros((len(sets), min(_COLUMNS, len(values) - first)), np.float32)
        part[rows[a:b], columns[a:b] - first] = 1
        shared = part @ part.T
        total += shared.astype(np.int64)
    return total


def _links(similarity: int) -> Callable:
    def links(ids: np.ndarray, is_left: np.ndarray | None, contents: np.ndarray) -> pd.DataFrame:
        """Links that connect all texts that are similar enough, at most one for each text."""
        sets = [np.frombuffer(c, np.uint64) for c in contents]
        shared = shared_counts(sets)
        sizes = np.array([len(s) for s in sets])
        linked = 100 * shared >= similarity * (sizes[:, None] + sizes[None, :] - shared)
        if is_left is not None:
            linked &= is_left[:, None] != is_left[None, :]
        found = []
        unseen = np.ones(len(ids), bool)
        for start in np.argsort(ids):
            if not unseen[start]:
                continue
            unseen[start] = False
            front = np.array([start])
            while len(front):
                front = np.flatnonzero(linked[front].any(0) & unseen)
                unseen[front] = False
                found += [(ids[start], ids[k]) for k in front]
        return pd.DataFrame(found, columns=["a", "b"])

    return links


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, shingle_words).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "shingles": sets})

    return docs.mapInPandas(read, f"id {docs.schema['id'].dataType.simpleString()}, shingles binary")


def _rank(column: str) -> Column:
    """Ids in an order unlike any they may come in, which keeps chains of smaller neighbours short."""
    return F.struct(F.xxhash64(column).alias("hash"), F.col(column).alias("id"))


def connected_classes(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``smallest``, the smallest id reachable over ``links`` (a, b), for every linked id.

    Each round hangs every id under its first neighbour in a fixed random order,
    and keeps the links between what others hang under, until none are left.
    ``folder`` holds the rounds.
    """
    spark = links.sparkSession
    links.where("a <> b").write.parquet(f"{folder}/links-0")
    rounds: list[DataFrame] = []
    while not (links := spark.read.parquet(f"{folder}/links-{len(rounds)}")).isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(_rank("b")).alias("first"))
        parents = first.select(F.col("a").alias("id"), F.least(_rank("a"), F.col("first"))["id"].alias("parent"))
        parents.write.parquet(f"{folder}/parents-{len(rounds)}")
        parents = spark.read.parquet(f"{folder}/parents-{len(rounds)}")
        rounds.append(parents)
        of_a, of_b = (parents.select(F.col("id").alias(c), F.col("parent").alias(f"{c}_parent")) for c in "ab")
        moved = links.join(of_a, "a").join(of_b, "b").select("a_parent", "b_parent")
        chained = parents.select(F.col("parent").alias("a")).distinct().join(of_a, "a").select("a", "a_parent")
        moved.toDF("a", "b").unionByName(chained.toDF("a", "b")).where("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct().write.parquet(f"{folder}/links-{len(rounds)}")
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("smallest"))
    roots = rounds[0].withColumnRenamed("parent", "root")
    for later in rounds[1:]:
        above = later.select(F.col("id").alias("root"), "parent")
        roots = roots.join(above, "root", "left").select("id", F.coalesce("parent", "root").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("id").alias("smallest"))
    return roots.join(smallest, "root").select("id", "smallest")


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity: int = SIMILARITY,
) -> DataFrame:
    """One row per document: its set's size, the smallest id of its class, and whether it is that document."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near_duplicates")
    _with_signatures(docs, id_column, text_column, shingle_words).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature")
    ).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    _meetings(texts).write.parquet(f"{folder}/meetings")
    meetings = spark.read.parquet(f"{folder}/meetings")
    id_type = texts.schema["id"].dataType.simpleString()
    _each_meeting(
        meetings.join(texts.select("id", "signature"), "id"), _near_signatures, "signature", f"id {id_type}"
    ).distinct().write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")

    wanted = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(near, "id", "left_semi")
    links = _each_meeting(
        meetings.join(_shingle_sets(wanted, shingle_words), "id"), _links(similarity), "shingles",
        f"a {id_type}, b {id_type}",
    )
    classes = connected_classes(links, folder)
    by_set = texts.join(classes, "id", "left").select("set_id", F.coalesce("smallest", "id").alias("smallest"))
    return signed.join(by_set, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.coalesce(F.col("smallest") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: int
) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns.

    Rows that repeat both id and text are kept once. Different texts that share an id count as one document: they
    are kept together, or dropped together if one of them has a near duplicate with a smaller id.
    """
    classes = near_duplicate_classes(docs, id_column, text_column, **options)
    dropped = classes.where("NOT kept").select(F.col("doc_id").alias(id_column))
    repeated = docs.where(F.col(id_column).isNotNull()).groupBy(id_column).count().where("count > 1").select(id_column)
    once = docs.join(dropped.union(repeated), id_column, "left_anti")
    several = docs.join(repeated, id_column, "left_semi").join(dropped, id_column, "left_anti")
    return once.unionByName(several.dropDuplicates([id_column, text_column]))
