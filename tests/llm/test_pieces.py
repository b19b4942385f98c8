"""Sentence pieces compared with the sentencepiece library, on texts made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as protocol

from cartwheel.llm import pieces, queries

ODD_TEXTS = [None, "", " ", "\x00", "▁ ▁", "<s> </s> <unk> <0x0A>", "a" * 70_000, " " * 20_000 + "b", "word " * 5000]
PARTS = [" ", "  ", "▁", "\n", "\t", "\r", "\x00", "\u00a0", "\u3000", "\u200b", "a", "th", "ing", "<s>", "12", "..."]
PARTS += ["é", "e\u0301", "ß", "中", "😀", "ﬁ", "½", "Ａ", "\U0010ffff", "İ"]


def _texts(n: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(n)]


def _serialised(**normaliser) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), "rb") as file:
        model = protocol.ModelProto.FromString(file.read())
    if rule := normaliser.pop("rule", None):
        rules = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        compiled = protocol.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
        model.normalizer_spec.precompiled_charsmap = compiled
    for name, value in normaliser.items():
        setattr(model.normalizer_spec, name, value)
    return model.SerializeToString()


@pytest.mark.parametrize(
    "normaliser",
    [{}, {"rule": "nfkc_cf"}, {"rule": "nmt_nfkc", "remove_extra_whitespaces": True}, {"add_dummy_prefix": False}],
    ids=str,
)
def test_ids_spans_and_texts_equal_the_library(normaliser):
    serialised = _serialised(**normaliser)
    own, library = pieces.PieceModel(serialised), sentencepiece.SentencePieceProcessor(model_proto=serialised)
    for text in [text or "" for text in ODD_TEXTS] + _texts(1500):
        ids, starts, ends = own.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        expected = [(p.begin, p.end) for p in library.encode_as_proto(text).pieces]
        assert list(zip(starts.tolist(), ends.tolist(), strict=True))[1:-1] == expected
        assert own.decode(ids) == library.decode(ids.tolist())


def test_any_ids_decode_as_in_the_library():
    serialised = _serialised()
    own, library = pieces.PieceModel(serialised), sentencepiece.SentencePieceProcessor(model_proto=serialised)
    rng = random.Random(4)
    for _ in range(3000):
        ids = rng.choices([0, 1, 2, 13, 35, 131, 199, 230, 260, 28705, rng.randrange(32_000)], k=rng.randint(0, 6))
        assert own.decode(np.array(ids, "<u4")) == library.decode(ids)


def test_the_longest_prefix_is_replaced():
    replacements = pieces.read_character_map(
        protocol.ModelProto.FromString(_serialised(rule="nfkc")).normalizer_spec.precompiled_charsmap
    )
    assert replacements["ﬁ"] == "fi"
    assert replacements["é"] == "é"
    model = pieces.PieceModel(_serialised(rule="nfkc"))
    spelled, at = model.normalise("ﬁé!")
    assert (spelled, at.tolist()) == ("▁fié!", [0, 0, 0, 1, 3, 4])


def test_models_of_another_kind_are_refused():
    model = protocol.ModelProto.FromString(_serialised())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="only BPE models"):
        pieces.PieceModel(model.SerializeToString())


def test_documents_are_encoded_whole_and_decoded(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(3, "again", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = pieces.encode_documents(docs)
    found = encoded.withColumn("text", pieces.decoded_text(encoded.ids)).collect()
    # The model spells a space as this character, so decoding gives it back as a space.
    assert sorted(r.text for r in found) == sorted((text or "").replace("▁", " ") for _, text, _ in rows)
    assert pieces.encode_documents(docs.limit(0)).count() == 0


def test_checksums_of_a_table_equal_the_library(spark, odd):
    library = sentencepiece.SentencePieceProcessor(model_proto=_serialised())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = queries.piece_round_trips(spark, odd).collect()
    assert len(found) == spark.read.parquet(f"{odd}/documents.parquet").count()
    for row in found:
        ids = library.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
