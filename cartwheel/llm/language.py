"""Language identification by words first, then by progressively shorter character n-grams.

A word that the model knows adds its log frequency in each language. An unseen
word is scored by the longest character n-grams of it that the model knows
(from four characters down to one), averaged, so that it weighs as one word.
Texts that are null or hold no letter are ``und``, with score 0. Any other text gets
the likeliest language that was learned, but is not recognised if most of its letters
belong to scripts that no language of the model is written in. A model that has
learned no language calls every text ``und`` and rejects none.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.words import mix

UNDETERMINED = "und"
#: Most documents that one training run reads, in equal parts for each language, but at least one of each.
TRAINING_DOCUMENTS = 8_000
#: Most entries (words and n-grams together) that a model keeps: the most frequent ones of each language, in equal parts.
MODEL_ENTRIES = 400_000
LONGEST_GRAM = 4
#: Share of a language's letters from which on a script is one of its own, not that of a few quoted words.
OWN_SCRIPT = 0.01
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Characters hashed at once; bounds the working memory for texts of any length.
_BLOCK = 1 << 16


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(maxsize=1)
def _scripts() -> tuple[np.ndarray, np.ndarray]:
    """Every letter's code point, and the number of its script: the first word of its name, such as LATIN or CJK."""
    letters = np.flatnonzero(_letters())
    names = [unicodedata.name(chr(c), "").partition(" ")[0].partition("-")[0] for c in letters]
    return letters.astype(np.uint32), np.unique(names, return_inverse=True)[1]


def _blocks(text: str) -> Iterator[np.ndarray]:
    """Code points of the lower-cased text, cut at spaces."""
    at = 0
    while at < len(text):
        end = at + _BLOCK
        if end < len(text):
            cut = text.rfind(" ", at, end)
            end = cut if cut > at else end
        yield np.frombuffer(text[at:end].lower().encode("utf-32-le", "replace"), np.uint32)
        at = end


def _gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` code points."""
    last = len(codes) - size + 1
    found = np.full(max(last, 0), size, np.uint64)
    for k in range(size if last > 0 else 0):
        found = found * _STEP + codes[k : k + last]
    return mix(found)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (int(_STEP), pow(int(_STEP), -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each run of letters."""
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = _letters()[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(2 * _BLOCK)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes.astype(np.uint64)) * powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts, ends


@dataclass
class LanguageModel:
    """Log frequencies per language of words (size 0) and n-grams, by sorted hash within each size."""

    languages: list[str]
    keys: dict[int, np.ndarray]
    logs: dict[int, np.ndarray]

    @cached_property
    def _slots(self) -> dict[int, tuple[np.ndarray, int]]:
        """For each size, the last entry of each slot of a hash table of entry numbers."""
        tables = {}
        for size, keys in self.keys.items():
            bits = max(10, (4 * len(keys)).bit_length())
            table = np.zeros(1 << bits, np.int32)
            table[keys >> np.uint64(64 - bits)] = np.arange(len(keys))
            tables[size] = table, 64 - bits
        return tables

    @cached_property
    def _readable(self) -> np.ndarray:
        """For each code point, whether it is a letter of a script that a language of the model is written in."""
        letters, scripts = _scripts()
        at, known = self._find(1, _gram_hashes(letters, 1))
        shares = np.zeros((scripts.max() + 1, len(self.languages)))
        np.add.at(shares, scripts[known], np.exp(self.logs[1][at[known]]))
        readable = np.zeros(0x110000, bool)
        readable[letters] = (shares >= OWN_SCRIPT).any(1)[scripts]
        return readable

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_slots", "_readable")}

    def _find(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each hash, and whether there is one."""
        keys = self.keys[size]
        if not len(keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        table, shift = self._slots[size]
        at = table[hashes >> np.uint64(shift)]
        known = keys[at] == hashes
        if not known.all():  # entries that share a slot with a later one
            rest = np.flatnonzero(~known)
            at[rest] = np.minimum(np.searchsorted(keys, hashes[rest]), len(keys) - 1)
            known[rest] = keys[at[rest]] == hashes[rest]
        return at, known

    def _block_scores(self, codes: np.ndarray) -> np.ndarray:
        words, starts, ends = _words(codes)
        at, known = self._find(0, words)
        total = self.logs[0][at[known]].sum(0, dtype=np.float64)
        starts, ends = starts[~known], ends[~known]
        for size in range(LONGEST_GRAM, 0, -1):
            if not len(starts):
                break
            counts = np.maximum(ends - starts - size + 1, 0)
            owner = np.repeat(np.arange(len(starts)), counts)
            first = np.cumsum(counts) - counts
            places = np.arange(len(owner)) - first[owner] + starts[owner]
            at, hit = self._find(size, _gram_hashes(codes, size)[places])
            owner = owner[hit]
            found = np.bincount(owner, minlength=len(starts))
            for k in range(len(self.languages)):
                sums = np.bincount(owner, self.logs[size][at[hit], k], minlength=len(starts))
                total[k] += (sums[found > 0] / found[found > 0]).sum()
            starts, ends = starts[found == 0], ends[found == 0]
        return total

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its posterior probability, and whether the text is in a script of the model."""
        if not self.languages:
            return UNDETERMINED, 0.0, True
        total, letters, readable = np.zeros(len(self.languages)), 0, 0
        for codes in _blocks(text) if isinstance(text, str) else ():
            total += self._block_scores(codes)
            letters += np.count_nonzero(_letters()[codes])
            readable += np.count_nonzero(self._readable[codes])
        if not letters:
            return UNDETERMINED, 0.0, False
        odds = np.exp(total - total.max())
        return self.languages[int(odds.argmax())], float(odds.max() / odds.sum()), bool(2 * readable >= letters)


def text_counts(text: str) -> pd.DataFrame:
    """How often each word (size 0) and character n-gram occurs."""
    found = []
    for codes in _blocks(text):
        words, _, _ = _words(codes)
        letters = _letters()[codes]
        found.append((0, words))
        for size in range(1, LONGEST_GRAM + 1):
            last = len(codes) - size + 1
            if last > 0:
                whole = np.logical_and.reduce([letters[k : k + last] for k in range(size)])
                found.append((size, _gram_hashes(codes, size)[whole]))
    frames = []
    for size, hashes in found:
        keys, n = np.unique(hashes, return_counts=True)
        frames.append(pd.DataFrame({"size": np.int32(size), "key": keys.view(np.int64), "n": n.astype(np.int64)}))
    return pd.concat(frames) if frames else pd.DataFrame({"size": [], "key": [], "n": []})


def fit_language_model(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    training_documents: int = TRAINING_DOCUMENTS,
    entries: int = MODEL_ENTRIES,
) -> LanguageModel:
    """Count words and n-grams per language over at most ``training_documents`` documents with a language.

    Documents and entries are shared out evenly, so that a frequent language doesn't crowd out a rare one.
    """
    known = docs.select(
        F.col(id_column).alias("_id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")
    ).where("text IS NOT NULL AND lang IS NOT NULL")
    n_languages = max(known.agg(F.count_distinct("lang")).first()[0], 1)
    of_language = Window.partitionBy("lang")
    by_hash = F.row_number().over(of_language.orderBy(F.xxhash64("_id"), "_id"))
    sample = known.select("_id", "lang", by_hash.alias("place")).where(F.col("place") <= max(training_documents // n_languages, 1))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = pd.concat([text_counts(t) for t in texts]).groupby(["size", "key"], as_index=False)["n"].sum()
                yield counts.astype({"size": "int32", "key": "int64", "n": "int64"}).assign(lang=lang)

    counted = (
        known.join(F.broadcast(sample), ["_id", "lang"], "left_semi")
        .select("text", "lang")
        .mapInPandas(count, "size int, key long, n long, lang string")
        .groupBy("size", "key", "lang")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(of_language.orderBy(F.desc("n"), "size", "key")))
        .groupBy("size", "key")
        .agg(F.collect_list(F.struct("lang", "n")).alias("by_lang"), F.sum("n").alias("total"), F.min("place").alias("place"))
        .where((F.col("total") > 1) & (F.col("place") <= max(entries // n_languages, 1)))
        .select("size", "key", F.inline("by_lang"))
        .toPandas()
    )
    languages = sorted(counted["lang"].unique())
    keys, logs = {}, {}
    for size in range(LONGEST_GRAM + 1):
        own = counted[counted["size"] == size]
        found, row = np.unique(own["key"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        table = np.zeros((len(found), max(len(languages), 1)))
        np.add.at(table, (row, np.searchsorted(languages, own["lang"])), own["n"].to_numpy(float))
        keys[size] = found
        logs[size] = np.log((table + 0.1) / (table.sum(0) + 0.1 * len(found) + 1)).astype(np.float32)
    return LanguageModel(list(languages), keys, logs)


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score`` and ``recognised`` for each text."""

    @F.pandas_udf("lang string, score double, recognised boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "recognised"])

    return predict(text)


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents whose text has a recognisable language, with all their columns."""
    return docs.where(predicted_language(model, F.col(text_column))["recognised"])
