"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library.

Natural text repeats its words, and no token of a word-splitting vocabulary reaches
across a space. So every worker encodes each distinct run between spaces once and
joins the stored ids. The result is that of encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Distinct runs a worker remembers before it starts afresh (about 50 MB, which it keeps between tasks of any kind).
REMEMBERED = 150_000


def read_vocabulary(path: str) -> str:
    """The vocabulary file's content, to be broadcast to executors that lack the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def runs(text: str) -> list[str]:
    """The text cut at spaces, tabs and line ends; some runs may be empty."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def byte_letters() -> dict[int, str]:
    """Code point 0-255 -> the character that byte-level vocabularies write for that byte:
    itself if it is visible, else the next free one from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {b: chr(b) for b in shown} | {
        b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(shown)))}


#: A word of Latin letters, then symbols if any: two units that no rule of the vocabulary joins.
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class RunEncoder:
    """Encodes texts run by run and remembers what it has encoded.

    ``encode_unit`` takes one unit (a lower-case word or a group of symbols) spelt in
    byte letters, ``encode_any`` takes a run of any kind; both give bytes, and the
    bytes of a text are those of its runs in order.
    """

    def __init__(self, encode_unit, encode_any, limit: int = REMEMBERED):
        self._unit, self._any, self._limit = encode_unit, encode_any, limit
        self._letters, self._runs, self._units = byte_letters(), {"": b""}, {"": b""}

    def _spelt(self, unit: str) -> bytes:
        if unit not in self._units:
            self._units[unit] = self._unit(unit.encode().decode("latin-1").translate(self._letters))
        return self._units[unit]

    def _encode(self, run: str) -> bytes:
        if m := WORD.fullmatch(run):
            word = self._spelt(m[1].lower())
            return word + self._spelt(m[2]) if m[2] else word
        return self._any(run)

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """One byte string for each text; a null text gives none, like an empty one."""
        out = []
        for text in texts:
            if len(self._runs) > self._limit:
                self._runs = {"": b""}
            if len(self._units) > self._limit:
                self._units = {"": b""}
            known, parts = self._runs, runs(text or "")
            for run in set(parts).difference(known):
                known[run] = self._encode(run)
            out.append(b"".join(map(known.__getitem__, parts)))
        return out


@lru_cache(maxsize=2)
def text_encoder(vocabulary: str) -> RunEncoder:
    """The worker's encoder, kept between tasks: texts to ids, as little-endian unsigned
    32-bit integers without special tokens. ``vocabulary`` is the file's content; it has to
    be a lower-casing vocabulary that cuts texts into words, single digits and symbols.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    split = tokenizer.model.tokenize
    return RunEncoder(
        lambda unit: array("I", [t.id for t in split(unit)]).tobytes(),
        lambda run: array("I", tokenizer.encode(run, add_special_tokens=False).ids).tobytes())
