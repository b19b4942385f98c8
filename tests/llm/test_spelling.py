"""Spelling variants compared with a comparison of all pairs. The words are made up for the tests."""

import random
from collections import Counter

from cartwheel.llm import spelling


def _edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    changed = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (changed | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def _by_all_edits(counts: dict[str, int], lead: int = 5) -> dict[str, tuple]:
    letters = "".join(sorted(set("".join(counts))))
    near = {word: sorted((-counts[o], o) for o in _edits(word, letters) if o in counts) for word in counts}
    forms = {w: own[0][1] if own and -own[0][0] >= lead * counts[w] else None for w, own in near.items()}
    found = {}
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (form, root, counts[word], len(near[word]), counts.get(form))
    return found


def _made_up_counts(n: int, letters: str) -> dict[str, int]:
    rng = random.Random(7)
    counts: dict[str, int] = {}
    while len(counts) < n:
        word = "".join(rng.choices(letters, k=rng.randint(6, 10)))
        for _ in range(rng.randint(1, 4)):
            counts[word] = rng.choice([5, 6, 30, 200, 1100, 6000])
            word = rng.choice(sorted(o for o in _edits(word, letters) if len(o) >= 6))
    return counts


def test_near_words_are_listed_where_they_are_sought():
    rng = random.Random(5)
    words = list(_made_up_counts(3000, "abcé"))
    frequent = spelling.frequent_grams(words)
    assert frequent
    for word in [*rng.sample(words, 150), "ab", "abc"]:
        sought = {entry[1:] for entry in spelling.index_entries(word, frequent) if entry[0]}
        assert len(sought) <= 4
        for other in _edits(word, "abcé"):
            if len(other) >= len(word):
                assert sought & {entry[1:] for entry in spelling.index_entries(other, frequent) if not entry[0]}


def test_variants_equal_all_edits(spark):
    counts = _made_up_counts(2500, "abcdé")
    counts |= {"a" * 70_000: 9, "a" * 69_999: 50, "lonely": 5}
    spread = spark.createDataFrame(list(counts.items()), "word string, n int")
    words = spread.selectExpr("explode(array_repeat(word, n)) AS word", "n AS form")
    longest = max(counts, key=len)
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert found.pop(longest) == (longest[1:], longest[1:], 9, 1, 50)
    assert found.pop(longest[1:])[:2] == (None, longest[1:])
    del counts[longest], counts[longest[1:]]
    assert found == _by_all_edits(counts)
    assert max(Counter(root for _, root, *_ in found.values()).values()) > 3


def test_words_are_runs_of_letters(spark):
    texts = ["Straße, ÉCOLE-école! O'Neill", None, "", "xxxxx1YYYYYY", "naïve\u0301s señorita"]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, word string")
    found = {(r.doc_id, r.word) for r in spelling.words_of(docs, 5).collect()}
    # Only A to Z are lower-cased, and a combining accent ends a run.
    assert found == {(0, "straße"), (0, "École"), (0, "école"), (0, "neill"), (3, "xxxxx"), (3, "yyyyyy"), (4, "naïve"), (4, "señorita")}


def test_few_words_have_no_variants(spark):
    words = spark.createDataFrame([("single",)] * 4 + [(None,), ("short",)], "word string")
    assert spelling.spelling_variants(words).count() == 0
    assert [tuple(r) for r in spelling.spelling_variants(words, rarest=4).collect()] == [("single", None, "single", 4, 0, None)]
