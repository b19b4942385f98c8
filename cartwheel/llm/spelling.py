"""Groups of spelling variants: words that differ in one character, led by the most frequent.

Words are found through an index of grams of variable length. From each place of
a word a gram grows while it is frequent, so common runs are told apart by longer
grams. One edit changes only the grams that hold it. Of two grams that don't
overlap, a near word therefore has at least one, at a known place. Each word
looks through the lists of its rarest such two, and every word met there is
verified.

The frequent grams come from a bounded sample of the words. They decide how long
the lists are, never which words are found.

Words are told apart by all but the case of A to Z. A null text has no words;
repeated rows count as often as they come.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cartwheel.llm.sampling import bounded_sample
from cartwheel.session import fresh_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Length and number of occurrences from which a word counts.
SHORTEST, RAREST = 6, 5
#: How many times as frequent as a word its form has to be.
LEAD = 5
#: Length of grams, which also never exceed half a word.
SHORTEST_GRAM, LONGEST_GRAM = 2, 8
#: Places from the start of a word at which grams are looked for; they hold many pairs of grams that don't overlap.
PLACES = 32
#: Words in the sample for frequent grams, the longest of them, and the number of words from which a gram is frequent.
SAMPLE, LONGEST_SAMPLED, FREQUENT = 50_000, 40, 8
#: Longest words that Spark's own edit distance, quadratic in their length, compares.
LONGEST_USUAL = 200
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, shortest: int = SHORTEST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every word of at least ``shortest`` characters, as ``doc_id`` and ``word``, as often as it occurs."""
    lowered = F.translate(F.col(text_column), _UPPER, _LOWER)
    runs = F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_column).alias("doc_id"), F.explode(runs).alias("word")).where(F.length("word") >= shortest)


def frequent_grams(words: list[str]) -> dict[str, int]:
    """The grams that are frequent, with the number of words that hold them."""
    held: Counter[str] = Counter()
    for word in words:
        spelled = f" {word} "
        sizes = range(SHORTEST_GRAM, LONGEST_GRAM + 1)
        held.update({spelled[k : k + size] for size in sizes for k in range(len(spelled) - size + 1)})
    return {gram: n for gram, n in held.items() if n >= FREQUENT}


def variable_grams(word: str, size: int, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The gram at each of a word's first places, at most half as long as a word of ``size`` characters."""
    spelled, longest = f" {word} ", min(LONGEST_GRAM, size // 2 + 1)
    grams = []
    for start in range(min(len(spelled) - 1, PLACES + 1)):
        end, last = start + SHORTEST_GRAM, min(start + longest, len(spelled))
        while end < last and spelled[start:end] in frequent:
            end += 1
        grams.append((spelled[start:end], start))
    return grams


def rarest_apart(grams: list[tuple[str, int]], frequent: dict[str, int]) -> tuple[tuple[str, int], tuple[str, int]]:
    """The two grams, the first one ending before the other starts, with the shortest lists as far as is known."""
    ranked = [(frequent.get(gram, 0), -len(gram), gram, place) for gram, place in grams]
    after = list(accumulate(reversed(ranked), min))[::-1]
    first = min(
        (ranked[k][0] + after[end][0], ranked[k], after[end])
        for k, (gram, place) in enumerate(grams)
        if (end := place + len(gram)) < len(grams)
    )
    return first[1][2:], first[2][2:]


def index_entries(word: str, frequent: dict[str, int]) -> Iterator[tuple[bool, str, int, int]]:
    """Whether it is looked for or listed, gram, size of the word to find, and place there.

    Words look for others of their own size and of one character more.
    """
    size = len(word)
    own = variable_grams(word, size, frequent)
    (before, start), (behind, end) = rarest_apart(own[:PLACES], frequent)
    yield from ((True, before, size + more, start) for more in (0, 1))
    yield from ((True, behind, size + more, end + more) for more in (0, 1))
    yield from ((False, gram, size, place) for gram, place in {*own, *variable_grams(word, size - 1, frequent)})


def near_words(counted: DataFrame) -> DataFrame:
    """Pairs of words (``word``, ``n``, ``other``, ``other_n``) that differ in one character inserted, deleted or replaced.

    ``counted`` has one row per ``word``, of two characters at least, with its ``n``. Each pair comes once.
    """
    spark, folder = counted.sparkSession, fresh_dir(counted.sparkSession, "grams")
    sampled = bounded_sample(counted.where(F.length("word") <= LONGEST_SAMPLED), SAMPLE, "word").select("word")
    frequent = spark.sparkContext.broadcast(frequent_grams([row.word for row in sampled.collect()]))

    def decompose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (word, n, *entry)
                for word, n in zip(batch["word"], batch["n"], strict=True)
                for entry in index_entries(word, frequent.value)
            ]
            yield pd.DataFrame(rows, columns=["word", "n", "sought", "gram", "size", "place"])

    counted.select("word", "n").mapInPandas(
        decompose, "word string, n long, sought boolean, gram string, size int, place int"
    ).select("word", "n", "sought", F.xxhash64("gram", "size", "place").alias("list")).write.parquet(folder)
    entries, size = spark.read.parquet(folder), F.length("word")
    listed = entries.where("NOT sought").select("list", F.col("word").alias("other"), F.col("n").alias("other_n"))
    once = (F.length("other") > size) | (F.col("other") > F.col("word"))
    met = entries.where("sought").select("list", "word", "n").join(listed, "list").where(once).drop("list")
    usual = met.where((size <= LONGEST_USUAL) & (F.levenshtein("word", "other", 1) == 1))
    long = met.where((size > LONGEST_USUAL) & (F.length("other") > LONGEST_USUAL)).where(_one_edit_apart("word", "other"))
    return usual.unionByName(long).distinct()


@F.pandas_udf(BooleanType())
def _one_edit_apart(words: pd.Series, others: pd.Series) -> pd.Series:
    """Whether the second word, as long as the first or longer by one, differs from it in one place, in linear time."""

    def apart(word: str, other: str) -> bool:
        at = next((k for k, (a, b) in enumerate(zip(word, other)) if a != b), len(word))
        return word[at + (len(word) == len(other)) :] == other[at + 1 :]

    return pd.Series([apart(*pair) for pair in zip(words, others, strict=True)], dtype=bool)


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``, the last of the forms that lead on from it.

    Every form is several times as frequent as the word before it, so chains are short; each round halves them.
    """
    spark, rounds = forms.sparkSession, 0
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/roots-0")
    while not (roots := spark.read.parquet(f"{folder}/roots-{rounds}")).where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        rounds += 1
        roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/roots-{rounds}")
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST, lead: int = LEAD) -> DataFrame:
    """One row per word: the near word that it is probably a variant of, and the last word that such forms lead to.

    ``words`` has a row per occurrence, in ``word``. ``form`` is the most frequent near word (among equals the first in
    code-point order) if it is at least ``lead`` times as frequent, otherwise null. ``n_near`` counts near words.
    """
    spark = words.sparkSession
    folder = fresh_dir(spark, "spelling")
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counted.where(F.col("n") >= rarest).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")

    pairs = near_words(counted)
    seen_from = [
        F.struct(F.col(a).alias("word"), F.col(b).alias("other"), F.col({"word": "n", "other": "other_n"}[b]).alias("other_n"))
        for a, b in (("word", "other"), ("other", "word"))
    ]
    nearest = pairs.select(F.inline(F.array(*seen_from))).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("first")
    )
    leads = -F.col("first.rank") >= lead * F.col("n")
    counted.join(nearest, "word", "left").select(
        "word",
        F.when(leads, F.col("first.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("first.rank")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")
    roots = _roots(found.where("form IS NOT NULL"), folder)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
