"""What the corpus operators promise to find, tried on all or many cases."""

from itertools import combinations

import numpy as np

from cartwheel.llm import contamination, language


def test_seeds_find_overlaps_with_replaced_words():
    """Replaces every choice of words of a shortest overlap, and looks for a seed that still agrees."""
    n = contamination.SHORTEST_OVERLAP
    words = np.arange(1, n + 1, dtype=np.uint64)
    hashes = set(zip(*map(np.ndarray.tolist, contamination.seed_hashes(words))))
    for n_replaced in range(n - contamination.LEAST_AGREEING + 1):
        found = []
        for places in combinations(range(n), n_replaced):
            changed = words.copy()
            changed[list(places)] += np.uint64(1000)
            found.append(not hashes.isdisjoint(zip(*map(np.ndarray.tolist, contamination.seed_hashes(changed)))))
        assert np.mean(found) >= (1 if n_replaced < 3 else 0.93)


def test_a_rare_language_keeps_its_words(spark):
    """One made-up text of a rare language among 300 of a frequent one, and room for few documents and entries."""
    frequent = [(k, " ".join(f"ba{chr(97 + k % 26)}{chr(97 + j % 26)}" for j in range(40)), "common") for k in range(300)]
    docs = spark.createDataFrame([*frequent, (999, "zuq zuq wix wix zuq", "rare")], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs, training_documents=20, entries=60)
    assert model.languages == ["common", "rare"]
    assert model.predict("wix zuq")[0] == "rare"
    assert model.predict("baab baac")[0] == "common"
