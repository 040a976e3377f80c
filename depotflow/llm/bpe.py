"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

Merging pairs by rank takes a pass for each merge. Here an Aho-Corasick automaton finds
all tokens in a word in one pass, and the encoder takes the longest at each place whose
pair with the token before is compatible: no merge of lower rank would have joined text
across their border. The tokens that merging gives are the only chain of compatible pairs,
so a place from which no token leads on is never tried twice, and the time is linear.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depotflow.llm.tokens import RunEncoder, read_vocabulary
from depotflow.session import ship_package

#: The suffix of tokens that end a word, and what it adds to the code point of their last letter.
WORD_END, END_SHIFT = "</w>", 0x1000


def _spelt(token: str) -> str:
    """The token with one character for each of its symbols."""
    if token.endswith(WORD_END) and token != WORD_END:
        token = token[:-len(WORD_END)]
        return token[:-1] + chr(ord(token[-1]) + END_SHIFT)
    return token


class Merges:
    """The merge rules of a vocabulary. Tokens are numbered in the order in which merging forms them."""

    def __init__(self, vocab: dict[str, int], merges: list):
        import ahocorasick

        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        formed = [a + b for a, b in pairs]
        base = sorted(set(vocab) - set(formed), key=vocab.get)
        number = {t: i for i, t in enumerate(base + formed)}
        self.ids = [vocab[t] for t in base + formed]
        self.n_base = len(base)
        self.parts = [None] * len(base) + [(number[a], number[b]) for a, b in pairs]
        self.joined = {p: n for n, p in enumerate(self.parts) if p}
        self.sizes = [len(_spelt(t)) for t in base + formed]
        self.found = ahocorasick.Automaton()
        for t, n in number.items():
            self.found.add_word(_spelt(t), n)
        self.found.make_automaton()
        self._tested: dict[tuple[int, int], bool] = {}

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging leaves the border between tokens ``a`` and ``b`` alone."""
        pair = (a, b)
        if pair not in self._tested:
            if len(self._tested) > 1_000_000:
                self._tested.clear()
            self._tested[pair] = self._border_holds(a, b)
        return self._tested[pair]

    def _border_holds(self, a: int, b: int) -> bool:
        before = len(self.ids)  # a merge across the border wins if it is formed before this
        while True:
            if self.joined.get((a, b), before) < before:
                return False
            if max(a, b) < self.n_base:
                return True
            # Undo the later of the two. Of equal merges, the one further left comes first.
            if a > b:
                before, a = a, self.parts[a][1]
            else:
                before, b = b + 1, self.parts[b][0]

    def encode(self, word: str) -> list[int]:
        """Vocabulary ids of one word, spelt in byte letters."""
        if not word:
            return []
        word = word[:-1] + chr(ord(word[-1]) + END_SHIFT)
        sizes, size = self.sizes, len(word)
        tokens_at = [[] for _ in word]  # shortest first
        for last, token in self.found.iter(word):
            tokens_at[last + 1 - sizes[token]].append(token)
        at, out, dead = 0, [], set()
        while at < size:
            options = tokens_at[at]
            while options:
                token = options.pop()
                if at + sizes[token] not in dead and (not out or self.compatible(out[-1], token)):
                    out.append(token)
                    at += sizes[token]
                    break
            else:
                if not out:
                    raise ValueError("the vocabulary lacks a symbol of this word")
                dead.add(at)
                at -= sizes[out.pop()]
        return [self.ids[t] for t in out]


class Decoder:
    """Ids to text: tokens joined by spaces, copied out of one buffer by their offsets."""

    def __init__(self, tokens: dict[str, int]):
        spelt = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            spelt[i] = token.encode() + b" "
        self.buffer = np.frombuffer(b"".join(spelt), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in spelt])])

    def __call__(self, ids: np.ndarray) -> str:
        starts = self.offsets[ids]
        sizes = self.offsets[ids.astype(np.int64) + 1] - starts
        ends = np.cumsum(sizes)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
        return self.buffer[source].tobytes()[:-1].decode()


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> tuple[RunEncoder, Decoder]:
    """The worker's encoder and decoder for a vocabulary file's content, kept between tasks."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    content = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    merges = Merges({t: i for t, i in content["model"]["vocab"].items() if t not in special},
                    content["model"]["merges"])
    rules = Tokenizer.from_str(vocabulary)  # only its normaliser and its cutting into words
    specials = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else re.compile("(?!)")

    def encode_any(run: str) -> bytes:
        ids = []
        for piece in specials.split(run):
            if piece in special:
                ids.append(special[piece])
            else:
                for word, _ in rules.pre_tokenizer.pre_tokenize_str(rules.normalizer.normalize_str(piece)):
                    ids += merges.encode(word)
        return array("I", ids).tobytes()

    return (RunEncoder(lambda unit: array("I", merges.encode(unit)).tobytes(), encode_any),
            Decoder(content["model"]["vocab"] | special))


def encode_and_decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its token ids and the text they decode to.

    Returns doc_id, ids (binary, little-endian unsigned 32-bit integers) and decoded
    (string). A null or empty text has no ids and decodes to an empty text. Repeated and
    null doc_ids are rows like any other; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def coded(batches):
        encode, decode = codec(vocabulary.value)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                ids = encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0), "ids": pa.array(ids, pa.binary()),
                    "decoded": pa.array([decode(np.frombuffer(x, "<u4")) for x in ids], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(coded, "doc_id long, ids binary, decoded string")
