"""Packing, near duplicates, benchmark overlaps and token totals, on small texts made up for the tests."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm import contamination, near_duplicates, packing, queries, token_counts
from cartwheel.llm.words import spaced, spaced_lower, word_hashes, word_spans

ODD_TEXTS = [None, "", " \n\t ", "one", "one", "Ünï çødé  😀 <|endoftext|>", "a" * 70_000, "word " * 5000]


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def test_word_hashes_follow_words_over_block_borders():
    text = "alpha beta\talpha\n" * 20_000
    hashes = word_hashes(spaced(text))
    assert len(hashes) == 60_000 == len(word_spans(spaced(text))[0])
    assert len(set(hashes.tolist())) == 2
    assert hashes[0] == hashes[2] == word_hashes(b"alpha")[0]


def test_best_fit_takes_the_tightest_and_closes_the_fullest():
    open_sequences = packing.OpenSequences(10, 2, 0)
    assert [open_sequences.place(n) for n in (4, 7, 3, 5)] == [(0, 0), (1, 0), (1, 7), (0, 4)]
    assert open_sequences.place(8) == (2, 0)
    assert open_sequences.place(6) == (3, 0)  # closes sequence 0, which has one place left
    assert open_sequences.place(1) == (2, 8)


def test_packed_pieces_hold_every_token_once(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(3, "one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    pieces = packing.pack_documents(docs, sequence_tokens=64).toPandas()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(ODD_TEXTS):
        own = pieces[pieces.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        ids = np.frombuffer(b"".join(own.tokens), "<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert (own.length[1:] == 64).all()
        assert (own.start == own.length.cumsum() - own.length).all()
    assert len(pieces[pieces.doc_id == 3]) == 2
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 64


@pytest.mark.parametrize("text", [" " * 1_000_000 + "a", "a" + "\n" * 700_000 + " <|endoftext|>b"], ids=["spaces", "lines"])
def test_long_runs_of_blanks_are_encoded(text):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.tokenizer(os.path.join(folder, packing.VOCABULARY))
    assert encode(text) == reference.encode(text, add_special_tokens=False).ids


def test_packing_an_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _brute_force(texts: dict[int, str | None], size: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = spaced_lower(text).split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    smallest = {i: i for i in texts}
    links = [
        (a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    for _ in texts:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_near_duplicate_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # so that the groups below take several blocks
    texts = dict(enumerate(ODD_TEXTS[:6]))
    for group in range(6):
        base = _words(group, 60)
        for copy in range(20):
            rng = random.Random(100 * group + copy)
            words = [w if rng.random() > 0.004 * copy else "changed" for w in base]
            texts[100 * group + 10 + copy] = " ".join(words).upper()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, id int")
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs, shingle_words=2).collect()}
    expected = _brute_force(texts, 2)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.kept for i, r in found.items()} == {i: i == c for i, c in expected.items()}
    assert found[0].n_shingles == found[1].n_shingles == found[2].n_shingles == 0
    assert found[3].n_shingles == 1


def test_repeated_rows_are_kept_once(spark):
    one, other, third = (" ".join(_words(seed, 60)) for seed in (21, 22, 23))
    rows = [(1, one), (1, one), (2, one), (3, other), (3, third), (3, third), (4, third), (5, None), (5, None)]
    rows += [(6, " ".join(_words(24, 60))), (6, one)]  # the second text is a copy of document 1, so both are dropped
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert len(kept) == 4
    assert set(kept) == {(1, one), (3, other), (3, third), (5, None)}


def test_classes_follow_long_chains(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    classes = near_duplicates.connected_classes(links, str(tmp_path / "rounds")).collect()
    assert {r.id: r.smallest for r in classes} == dict.fromkeys(range(41), 0)


def test_overlaps_are_found_despite_replaced_words(spark):
    passage = _words(1, 40)
    changed = [w if k % 8 else "other" for k, w in enumerate(passage)]
    texts = [
        " ".join(_words(2, 300) + passage + _words(3, 300)),
        " ".join(_words(4, 50) + changed),
        " ".join(_words(5, 500)),
        " ".join(_words(6, 50) + passage[:6] + _words(7, 50)),
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(passage)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_overlaps(docs, items).collect()}
    assert set(found) == {0, 1}
    assert (found[0].item_id, found[0].first_word, found[0].n_words) == (7, 300, 40)
    assert found[1].n_agreeing == 35
    kept = contamination.drop_contaminated(docs.withColumn("item_id", docs.doc_id), items)
    assert kept.columns == ["doc_id", "text", "item_id"]
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert contamination.find_overlaps(docs, items.limit(0)).count() == 0


def test_contaminated_rows_are_dropped_whatever_their_id(spark):
    passage, clean = " ".join(_words(1, 40)), " ".join(_words(2, 40))
    rows = [(None, passage), (None, clean), (None, None), (1, passage + " more"), (1, clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    kept = {tuple(r) for r in contamination.drop_contaminated(docs, items).collect()}
    assert kept == {(None, clean), (None, None), (1, clean)}


def test_short_items_are_found_whole(spark):
    item = _words(11, 5)
    texts = [
        " ".join(_words(12, 90) + item + _words(13, 90)).upper(),
        " ".join(_words(14, 90) + item[:4]),
        " ".join(item),
        " ".join(_words(15, 20) + item[:2] + ["other"] + item[3:]),
        " ".join(_words(16, 20) + _words(17, 11)),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, " ".join(item) + "?"), (2, " ".join(_words(17, 11))), (3, "")]
    found = contamination.find_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    places = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.item_first_word, r.n_agreeing) for r in found}
    assert places == {(0, 1, 90, 5, 0, 5), (2, 1, 0, 5, 0, 5), (4, 2, 20, 11, 0, 11)}


def test_token_totals_follow_signed_changes_and_ignore_repeats(spark, tmp_path):
    schema = "change string, source string, lang string, tokenizer string, tokens long, previous_tokens long"
    rows = lambda *changes: spark.createDataFrame(list(changes), schema)
    totals = token_counts.TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.read().count() == 0
    first = rows(("insert", "a", "en", "v1", 10, None), ("insert", "a", "en", "v1", 5, None), ("insert", None, None, "v1", 2, None))
    assert totals.commit("1", first)
    assert not totals.commit("1", first)
    assert totals.commit("2", rows(("revise", "a", "en", "v1", 8, 10), ("delete", None, None, "v1", 2, None)))
    (tmp_path / "totals" / "3" / "broken").mkdir(parents=True)  # an attempt that never finished
    assert [tuple(r) for r in totals.read().collect()] == [("a", "en", "v1", 2, 13)]
    with pytest.raises(Exception, match="unknown change: move"):
        totals.commit("4", rows(("move", "a", "en", "v1", 1, None)))


def test_totals_of_a_changing_table_equal_a_full_count(spark, data_root, monkeypatch):
    commits, commit = [], token_counts.TokenTotals.commit

    def recorded(self, batch, changes):
        commits.append(({r.change for r in changes.select("change").distinct().collect()}, commit(self, batch, changes)))

    monkeypatch.setattr(token_counts.TokenTotals, "commit", recorded)
    found = queries.token_totals(spark, f"{data_root}/sf0.001").collect()
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    expected = token_counts.signed_totals(token_counts.insertions(docs)).collect()
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert set().union(*(kinds for kinds, _ in commits)) == {"insert", "revise", "delete"}
    assert [new for _, new in commits] == [True] * 8 + [False] * 8


def test_inserted_documents_are_counted_by_group(spark):
    docs = spark.createDataFrame([("s", "en", "one two"), ("s", "en", None), (None, None, "")], "source string, lang string, text string")
    found = token_counts.signed_totals(token_counts.insertions(docs)).collect()
    assert sorted((r.source or "", r.documents, r.tokens) for r in found) == [("", 1, 0), ("s", 2, 2)]
