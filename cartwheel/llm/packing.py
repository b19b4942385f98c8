"""Packing of tokenized documents into training sequences of a fixed length.

Each task packs the documents it reads, in one pass and without a shuffle. It
keeps a bounded number of partly filled sequences, found through a bitset keyed
by free space: a piece goes where it leaves the least room. When too many
sequences are open, the fullest is closed.

A null text is an empty document, of one end token. Repeated rows are packed as
often as they come. Only documents longer than a sequence are cut.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
#: Partly filled sequences that a task keeps open.
OPEN_SEQUENCES = 4096
#: The token that ends every document.
END_TOKEN = 0
#: Vocabulary of the byte-level BPE tokenizer, as ranks, and the pattern that splits texts for it.
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Text that stands for a single token, numbered after the vocabulary.
SPECIAL = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The same tokenizer in a slower form, for texts with a run of blanks of at least this length, which the faster can't read.
SLOW_VOCABULARY, LONG_BLANK = "byte_bpe_50k.json", 100_000


def has_long_blank(text: str) -> bool:
    return len(text) >= LONG_BLANK and any(m.end() - m.start() >= LONG_BLANK for m in re.finditer(r"\s+", text))


@lru_cache(maxsize=2)
def slow_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Callable[[str], list[int]]:
    """Gives the token ids of a text."""
    slow = os.path.join(os.path.dirname(path), SLOW_VOCABULARY)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})

    def encode(text: str) -> list[int]:
        if has_long_blank(text):
            return slow_tokenizer(slow).encode(text, add_special_tokens=False).ids
        return encoding.encode(text, allowed_special="all") if SPECIAL in text else encoding.encode_ordinary(text)

    return encode


class OpenSequences:
    """Best fit among a bounded number of open sequences of one capacity."""

    def __init__(self, capacity: int, most_open: int, first_id: int) -> None:
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.spaces = 0  # bit s is set if an open sequence has s free places
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.n_open = 0

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        taken = sequences.pop()
        if not sequences:
            self.spaces &= ~(1 << space)
        self.n_open -= 1
        return taken

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that gets a piece of this length, and where in it the piece starts."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := space - length:
            if self.n_open >= self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - space


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document; only the first may be shorter than a sequence."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """One row per piece: its tokens, the sequence it belongs to and its place there.

    ``tokens`` holds the piece's token ids as little-endian unsigned 32-bit integers.
    ``tokenizer_dir`` defaults to the environment's TOKENIZER_DIR.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer(vocabulary)
        sequences = OpenSequences(sequence_tokens, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encode(text if isinstance(text, str) else ""), END_TOKEN], "<u4")
                for piece, (start, length) in enumerate(cut(len(ids), sequence_tokens)):
                    pieces.append((doc_id, piece, start, length, ids[start : start + length].tobytes()))
            pieces.sort(key=lambda p: -p[3])  # long pieces first leave fewer gaps
            places = [sequences.place(p[3]) for p in pieces]
            yield pd.DataFrame(
                [(*p, *at) for p, at in zip(pieces, places, strict=True)],
                columns=["doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset"],
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInPandas(
        pack,
        f"doc_id {id_type}, piece int, start long, length long, tokens binary, sequence_id long, offset long",
    )
