"""Sentence pieces: token ids of a text with the place of each in the original bytes, and back to text.

A text is normalised by the model's compiled character map, which replaces the
longest known prefix at each position. The source position of every resulting
character is kept, so each piece, found on the normalised text, is projected
back to the bytes it came from. Ids equal those of the sentencepiece library
for BPE models without user-defined pieces; other models are refused.

A null text is empty and gives the begin and end ids alone. Repeated rows are
encoded as often as they come, and texts of any length are encoded whole.
"""

from __future__ import annotations

import codecs
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as protocol

MODEL = "piece_bpe_32k.model"
#: Stands for a space inside pieces.
SPACE = "▁"
#: Words whose pieces a worker remembers, and the longest of them.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 500_000, 48
_TYPES = protocol.ModelProto.SentencePiece.Type


def read_character_map(compiled: bytes) -> dict[str, str]:
    """The replacements of a compiled character map.

    The map is the size of a double-array trie, its 32-bit units, and the
    replacements, each ended by a zero byte. A unit holds a label (bits 0-7),
    whether a key ends here (bit 8) and the offset of its children (bits 10-30,
    times 256 if bit 9 is set); the child of an ended key is the place of its
    replacement.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64), compiled[4 + size :]
    offsets = (units >> 10) << np.where(units & 0x200, 8, 0)
    labels, places = np.arange(1, 256), {}
    front = [(b"", int(offsets[0]))]
    while front:
        key, base = front.pop()
        children = base ^ labels
        for child in children[(children < len(units)) & (units[children % len(units)] & 0x800000FF == labels)].tolist():
            longer, below = key + bytes([child ^ base]), child ^ int(offsets[child])
            if units[child] & 0x100:
                places[longer] = int(units[below] & 0x7FFFFFFF)
            front.append((longer, below))
    return {k.decode(): texts[at : texts.index(b"\0", at)].decode() for k, at in places.items()}


def _one_for_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _one_for_each_byte)


class _Words(dict):
    """The ids of the words met so far."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.model.encode_word(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceModel:
    """Encodes and decodes texts with a serialised sentencepiece model."""

    def __init__(self, serialised: bytes) -> None:
        model = protocol.ModelProto.FromString(serialised)
        types = [p.type for p in model.pieces]
        if model.trainer_spec.model_type != model.trainer_spec.BPE or {_TYPES.USER_DEFINED, _TYPES.UNUSED} & set(types):
            raise ValueError("only BPE models without user-defined or unused pieces are supported")
        self.spec, self.byte_fallback = model.normalizer_spec, model.trainer_spec.byte_fallback
        self.replacements = read_character_map(self.spec.precompiled_charsmap)
        self.longest_key = max(map(len, self.replacements), default=0)
        firsts = "".join(sorted({key[0] for key in self.replacements}))
        self.replaceable = re.compile(f"[{re.escape(firsts)}]") if firsts else None
        self.unknown = types.index(_TYPES.UNKNOWN)
        self.begin, self.end = (
            next(i for i, p in enumerate(model.pieces) if p.piece == name)
            for name in (model.trainer_spec.bos_piece, model.trainer_spec.eos_piece)
        )
        self.pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _TYPES.NORMAL}
        self.scores = {p.piece: -p.score for p in model.pieces if p.type == _TYPES.NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _TYPES.BYTE}
        self.surfaces = [p.piece.replace(SPACE, " ").encode() if p.type == _TYPES.NORMAL else b"" for p in model.pieces]
        self.surfaces[self.unknown] = model.trainer_spec.unk_surface.encode()
        for byte, i in self.byte_ids.items():
            self.surfaces[i] = bytes([byte])
        #: Characters that a piece stands for, and whether it is a byte inside a character.
        self.widths = np.array(
            [len(p.piece) if p.type == _TYPES.NORMAL else p.type != _TYPES.CONTROL for p in model.pieces]
        )
        self.visible = np.array([kind != _TYPES.CONTROL for kind in types])
        self.spelled = np.array([kind == _TYPES.NORMAL for kind in types])
        self.continues = np.isin(np.arange(len(types)), [i for byte, i in self.byte_ids.items() if 0x80 <= byte < 0xC0])
        self.remembered = _Words(self)
        self.words = self._word_pattern()

    def _word_pattern(self) -> re.Pattern:
        """Splits a text where no piece reaches across: before spaces, around unknown characters, beside letters."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            return re.compile(".+", re.DOTALL)
        known = sorted(set("".join(self.pieces)) - {SPACE})
        groups = ["".join(known)]
        if not any(a.isalpha() != b.isalpha() for p in self.pieces for a, b in pairwise(p.lstrip(SPACE))):
            groups = ["".join(c for c in known if c.isalpha() == letters) for letters in (True, False)]
        runs = "|".join(f"{SPACE}*[{re.escape(group)}]+" for group in groups if group)
        return re.compile(f"{runs}|{SPACE}+|[^{SPACE}]")

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as pieces spell it, and where each character, and the end, lies in the original characters."""
        at = np.arange(len(text) + 1)
        if self.replaceable:
            text, at = self._replaced(text)
        if self.spec.remove_extra_whitespaces:
            blank = np.frombuffer(text.encode("utf-32-le"), "<u4") == 0x20
            kept = np.flatnonzero(~(blank & np.r_[True, blank[:-1]])) if text else np.zeros(0, int)
            while len(kept) and text[kept[-1]] in (" ", SPACE):
                kept, at = kept[:-1], np.r_[at[:-1], at[kept[-1]]]
            text, at = "".join(text[k] for k in kept), np.r_[at[kept], at[-1]]
        if text and self.spec.add_dummy_prefix:
            text, at = " " + text, np.r_[at[0], at]
        return text.replace(" ", SPACE), at

    def _replaced(self, text: str) -> tuple[str, np.ndarray]:
        parts, places, done = [], [], 0
        for found in self.replaceable.finditer(text):
            start = found.start()
            if start < done:
                continue
            for end in range(min(start + self.longest_key, len(text)), start, -1):
                if (new := self.replacements.get(text[start:end])) is not None:
                    parts += text[done:start], new
                    places += np.arange(done, start), np.full(len(new), start)
                    done = end
                    break
        return "".join(parts) + text[done:], np.concatenate([*places, np.arange(done, len(text) + 1)])

    def _merged(self, word: str) -> list[str]:
        """The word's pieces: neighbours are joined in order of the joined piece's score, leftmost first."""
        parts, score = list(word), self.scores.get
        scores = [score(a + b, math.inf) for a, b in pairwise(parts)]
        while scores and (best := min(scores)) < math.inf:
            k = scores.index(best)
            parts[k] += parts.pop(k + 1)
            del scores[k]
            if k:
                scores[k - 1] = score(parts[k - 1] + parts[k], math.inf)
            if k < len(scores):
                scores[k] = score(parts[k] + parts[k + 1], math.inf)
        return parts

    def _merged_long(self, word: str) -> list[str]:
        """The same with a queue, in time nearly proportional to the word's length."""
        parts: list[str | None] = list(word)
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if joined in self.scores:
                    heappush(queue, (self.scores[joined], left, joined))

        for left in range(len(word) - 1):
            offer(left)
        while queue:
            _, left, joined = heappop(queue)
            right = after[left]
            if parts[left] is None or right >= len(parts) or len(parts[left]) + len(parts[right]) != len(joined):
                continue
            parts[left], parts[right], after[left] = joined, None, after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [part for part in parts if part]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of a run of characters that no piece reaches out of."""
        ids: list[int] = []
        for part in self._merged(word) if len(word) <= LONGEST_REMEMBERED else self._merged_long(word):
            if (own := self.pieces.get(part)) is not None:
                ids.append(own)
            elif self.byte_fallback:
                ids += [self.byte_ids[byte] for byte in part.encode()]
            else:
                ids.append(self.unknown)
        return tuple(ids)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end ids, and where each one's bytes start and end in the text's UTF-8."""
        normalised, at = self.normalise(text)
        found = chain.from_iterable(map(self.remembered.__getitem__, self.words.findall(normalised)))
        ids = np.array([self.begin, *found, self.end], "<u4")
        widths = self.widths[ids]
        widths[:-1][self.continues[ids[1:]]] = 0  # the last byte of a character stands for all of it
        ends = np.cumsum(widths)
        starts = ends - widths
        if not text.isascii():
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            sizes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(int)
            at = np.r_[0, np.cumsum(sizes)][at]
        if not self.byte_fallback:  # unknown neighbours are one piece
            again = (ids == self.unknown) & np.r_[False, ids[:-1] == self.unknown]
            ids, starts, ends = ids[~again], starts[~again], ends[np.r_[~again[1:], True]]
        return ids, at[starts].astype("<u4"), at[ends].astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that form no character become one replacement character each."""
        surfaces = [self.surfaces[i] for i in ids.tolist()]
        strips = self.spec.add_dummy_prefix or self.spec.remove_extra_whitespaces
        for k in np.flatnonzero(self.visible[ids]) if strips else []:
            if not self.spelled[ids[k]]:
                break
            surfaces[k] = surfaces[k].removeprefix(b" ")
            if surfaces[k] or not self.spec.remove_extra_whitespaces:
                break
        cuts = [0, *np.flatnonzero(~self.visible[ids]).tolist(), len(ids)]  # no character reaches over a control id
        return "".join(b"".join(surfaces[a:b]).decode("utf-8", "replace-each-byte") for a, b in pairwise(cuts))


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model in a file, read once by each worker."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


def _path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)


def encode_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its token ids, and where each one's bytes start and end in the text.

    ``ids``, ``starts`` and ``ends`` hold little-endian unsigned 32-bit integers,
    one for each token. ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    path = _path(tokenizer_dir)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = piece_model(path)
        for batch in batches:
            encoded = [
                (doc_id, *(part.tobytes() for part in model.encode(text if isinstance(text, str) else "")))
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
            ]
            yield pd.DataFrame(encoded, columns=["doc_id", "ids", "starts", "ends"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInPandas(
        encode, f"doc_id {id_type}, ids binary, starts binary, ends binary"
    )


def decoded_text(ids: Column, tokenizer_dir: str | None = None) -> Column:
    """The text of token ids stored as ``encode_documents`` stores them; null for null."""
    path = _path(tokenizer_dir)

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        model = piece_model(path)
        return column.map(lambda stored: None if stored is None else model.decode(np.frombuffer(stored, "<u4")))

    return decode(ids)
