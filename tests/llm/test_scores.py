"""Toxicity, language, quality, licences and main text, on small texts made up for the tests."""

import random
import re
from itertools import product

import numpy as np
import pytest

from cartwheel.llm import binary_tree, language, licenses, line_quality, main_text, quality_rules, toxicity

RNG = random.Random(3)
COMMON = ["river", "stone", "walks", "under", "bright", "morning", "light", "while", "people", "carry", "bread"]


def _sentence(n: int) -> str:
    return " ".join(RNG.choice(COMMON) + RNG.choice(["", "s", "ed"]) for _ in range(n)) + "."


def test_toxicity_learns_words_and_pairs_and_keeps_few_weights(spark):
    rows = []
    for i in range(600):
        words = _sentence(40).split()
        if i % 3 == 0:
            words[5:5] = ["grotty"] if i % 2 else ["cold", "toad"]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1000, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    assert 0 < len(model.slots) < 200
    assert model.score(_sentence(30) + " Grotty! " + _sentence(30)) >= toxicity.THRESHOLD
    assert model.score("a cold toad " + _sentence(30)) >= toxicity.THRESHOLD
    assert model.score(_sentence(60)) < toxicity.THRESHOLD
    assert model.score(None) == model.score("") < toxicity.THRESHOLD
    kept = toxicity.drop_toxic(docs.withColumn("score", docs.doc_id), model)
    assert kept.columns == ["doc_id", "text", "score"]
    assert {r.doc_id for r in kept.collect()} >= {1, 2, 1000, 1001}


def test_language_backs_off_from_words_to_characters(spark):
    spoken = {"en": "the weather was rather strange this morning", "de": "das wetter war heute morgen ziemlich schön"}
    rows = [(i, spoken[lang], lang) for i, lang in enumerate(["en", "de"] * 20)] + [(90, None, "en"), (91, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    assert model.languages == ["de", "en"]
    assert model.predict("the morning")[0] == "en"
    assert model.predict("Ziemliches Morgenwetter")[0] == "de"  # unseen words
    assert model.predict("weatherings strangely")[0] == "en"
    for empty in (None, "", "123 !!"):
        assert model.predict(empty) == ("und", 0.0, False)
    assert {r.doc_id for r in language.drop_unidentified(docs, model).collect()} == {*range(40), 91}


def test_texts_in_an_unlearned_script_are_not_recognised(spark):
    rows = [(i, "the weather was rather strange this morning", "en") for i in range(40)]
    rows[7] = (7, "the weather in αβγ was strange " + "this morning " * 20, "en")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    greek, chinese = "ο καιρός ήταν μάλλον περίεργος σήμερα αβγ", "今天早上天气有点奇怪 the"
    for text in (greek, chinese):
        language_found, _, recognised = model.predict(text)
        assert (language_found, recognised) == ("en", False)
    assert model.predict("the strange καιρός this morning")[::2] == ("en", True)
    more = docs.union(spark.createDataFrame([(50, greek, None), (51, chinese, None)], docs.schema))
    assert {r.doc_id for r in language.drop_unidentified(more, model).collect()} == set(range(40))


def test_tree_marginals_match_enumeration():
    model = binary_tree.BinaryTreeModel(np.zeros(1), np.array([[0.5, -0.7], [-0.2, 0.9]]))
    parents, scores = [-1, 0, 0, 1, 1, -1], [0.3, -1.0, 0.8, 0.1, -0.4, 2.0]
    total, ones = 0.0, np.zeros(6)
    for labels in product((0, 1), repeat=6):
        weight = np.exp(
            sum(s * x for s, x in zip(scores, labels, strict=True))
            + sum(model.potentials[labels[p], x] for p, x in zip(parents, labels, strict=True) if p >= 0)
        )
        total += weight
        ones += weight * np.array(labels)
    assert np.allclose(model.marginals(scores, parents), ones / total)


def test_line_quality_parts_junk_from_prose(spark):
    rows = []
    for i in range(300):
        lines = [_sentence(RNG.randint(5, 25)) for _ in range(4)]
        if i % 4 == 0:
            lines = [re.sub(" ", " ### ", line) if i % 8 else "buy " * 20 for line in lines]
        rows.append((i, "\n".join(lines), int(i % 4 != 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int")
    model = line_quality.fit_quality_model(docs, labels.where("doc_id % 3 <> 0"))
    held_out = [r for r in rows if r[0] % 3 == 0]
    right = sum((model.score(text) >= 0.5) == label for _, text, label in held_out)
    assert right >= 0.95 * len(held_out)
    assert model.score(None) == model.score("") == model.score(" \n ") == 0


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", "mit,mit-notice"),
        ("This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-notice"),
        ("Licensed under CC BY-NC 4.0", "cc-by,cc-by-notice"),
        ("licensed under an Apache licence", ""),
        ("the gnu  general\npublic LICENSE", "gpl"),
        (None, ""),
    ],
)
def test_license_labels(text, labels):
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.NOTICES)
    assert scanner.scan(text)[5] == labels


GPL_HEADER = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
   derived from this software without specific prior written permission."""
BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
   This product includes software developed by the University of California, Berkeley and its contributors."""


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (GPL_HEADER, "gpl,gpl-header"),
        (GPL_HEADER.replace("either version 3", "version 2").split(", or")[0], "gpl,gpl-header"),
        (BSD_TEXT, "bsd-text"),
        (BSD_TEXT.replace("1.", "*").replace("2.", "*") + BSD_NAMES, "bsd-text"),
        (BSD_TEXT + BSD_ADVERTISING + BSD_NAMES.replace("3.", "4."), "bsd-text"),
        (BSD_TEXT + "\n3. The name of the author may not" + BSD_NAMES.split(" may")[1], "bsd-text"),
    ],
)
def test_whole_license_texts_are_covered(text, labels):
    found = licenses.LicenseScanner(licenses.PHRASES, licenses.NOTICES).scan(text)
    assert found[5:] == (labels, 1.0)


def test_template_regions_and_phrase_places(spark):
    automaton = licenses.TemplateAutomaton("granted [free of charge] by {2} today")
    words = licenses.word_hashes(b"granted free of charge by the owner today granted by today granted free by x today")
    starts = np.arange(len(words))
    assert automaton.find(words, starts) == [(0, 8), (8, 11)]
    docs = spark.createDataFrame([(1, "mit license or MIT-License"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (5, 2, 0, 3)
    assert (found[2].n_words, found[2].first_word, found[2].labels, found[2].score) == (0, None, "", 0.0)


def test_text_measures_by_hand():
    text = "a b c\na b c\n\n\nx# é|\na b c"
    assert quality_rules.text_measures(text) == (11, 13, 2, 2, 9)
    assert quality_rules.text_measures(None) == quality_rules.text_measures("") == (0, 0, 0, 0, 0)


def test_rules_adapt_to_each_source(spark):
    symbols = {"prose": 0, "code": 12}
    rows = []
    for i in range(600):
        source = "code" if i % 2 else "prose"
        text = _sentence(80) + " #$" * RNG.randint(symbols[source], 3 * symbols[source] + 1)
        rows.append((i, text, "en", source))
    rows += [(900, _sentence(80) + " ##$$%%&&**" * 20, "en", "prose"), (901, "short", None, None), (902, None, "en", "prose")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    assert len(found) == len(rows)
    assert not found[900].kept and not found[900].base_failed
    assert found[901].base_failed and found[902].base_failed
    assert sum(found[i].kept for i in range(600)) >= 595


def test_limits_follow_what_is_usual_in_a_source(spark):
    rows = [(i, _sentence(80) + " #$" * (10 + i % 20) * (i % 2), "en", "code" if i % 2 else "prose") for i in range(600)]
    some_symbols = _sentence(80) + " #$" * 12
    rows += [(900, some_symbols, "en", "prose"), (901, some_symbols, "en", "code")]
    rows += [(902, " ".join(RNG.choices("abcdefghijklmnopqrstuvwxyz", k=90)), "en", "prose")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    assert not any(found[i].base_failed for i in (900, 901, 902))
    assert [found[i].kept for i in (900, 901, 902)] == [False, True, False]
    assert all(found[i].kept for i in range(600))


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "one line\nand another"), (2, ""), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None), (9, 1, 1)], "doc_id long, quality int, toxic int")
    harmless = toxicity.fit_toxicity_model(docs, labels)
    assert toxicity.drop_toxic(docs, harmless).count() == 3
    neutral = line_quality.fit_quality_model(docs, labels)
    assert [neutral.score(r.text) for r in docs.orderBy("doc_id").collect()] == [0.5, 0.0, 0.0]


def test_without_a_known_language_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "one line", None), (2, None, "en")], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    assert model.predict("one line") == ("und", 0.0, True)
    assert language.drop_unidentified(docs, model).count() == 2


def test_main_text_leaves_out_what_surrounds_it():
    model = main_text.train()
    html = (
        "<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><nav><a href='>'>Home</a></nav>"
        "<div class='ad'>Buy now</div><article><h1>A &amp; B</h1><p>First   <b>bold<br>text\n<p>No.</article>"
        "<section class=comments><p>I for one disagree with every word of this.</section><footer>&copy; us</footer>"
    )
    assert model.extract(html) == "A & B\n\nFirst bold text\n\nNo."
    assert model.extract(None) == model.extract("") == model.extract("<!-- nothing") == ""
    assert model.extract("plain <i>text</i>") == "plain text"
    assert model.extract("<p " * 2000) is not None


def test_main_text_of_a_table(spark):
    pages = spark.createDataFrame([(1, "u", "<p>one<p>two"), (2, None, None)], "page_id long, url string, html string")
    found = main_text.extract_main_text(pages, main_text.train()).collect()
    assert [tuple(r) for r in found] == [(1, "u", "one\n\ntwo"), (2, None, "")]
