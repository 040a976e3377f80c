"""Line-first cleaning: judge every line, drop those that fail, then judge the document.

A line fails if it looks like navigation (several short items between bars, or one of a run of
short lines without punctuation), is boilerplate (a licence or cookie notice and the like, that makes up half
of the line; of a long line, half of the sentences), has too few letters, or is a long line without any closing punctuation. A document is rejected if a base rule fails (too
short or too repetitive) or if the failed lines hold too much of its text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from depotflow.session import ship_package

SYMBOLS = re.compile(r"[#*$%&|<>]")
SPACES = re.compile(r"[\x20\x09-\x0D]")
#: What separates the items of a menu written on one line.
MENU_BAR = re.compile(r"\s[|»›•·]\s")
#: Phrases of notices that are not part of an article. Some take in the rest of their sentence.
BOILERPLATE = re.compile(
    r"^\W*(?:subscribe to|sign up for|click here|read more|share on|follow us|skip to|log ?in to)\b[^.!?]*"
    r"|all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept (?:all )?cookies"
    r"|(?:we|site|page) uses? cookies\b[^.!?]*|use cookies|lorem ipsum.*|subscribe to our|sign up for our|click here|read more"
    r"|(?:enable|requires?|turn on|activate) javascript\b[^.!?]*|javascript (?:is|must be|seems to be) (?:disabled|enabled|required|turned)\b[^.!?]*"
    r"|powered by|licen[sc]ed under\b.*|under (?:a )?(?:creative commons|cc[ -]by).*"
    r"|(?:released|distributed|published|available|provided) under\b.{0,60}\blicen[sc]e.*|copyright (?:\(c\)|©|\d{4})[^.]*", re.IGNORECASE)
#: Each of these phrases holds one of these; looking for them first spares most lines the search.
HINTS = ("subscribe", "sign up", "click here", "read more", "share on", "follow us", "skip to", "log in", "login", "rights reserved",
         "terms of", "policy", "cookies", "lorem ipsum", "javascript", "powered by", "licen", "creative commons", "cc by", "cc-by", "copyright")
SENTENCE_END = re.compile(r"[.!?…:;。！？]")
PUNCTUATION = re.compile(r"[.!?…:;,。！？、]")
BETWEEN_SENTENCES = re.compile(r"(?<=[.!?…])\s+|(?<=[。！？])")


@dataclass(frozen=True)
class Rules:
    min_words: int = 50
    #: Largest share of words in repeated 3-word windows.
    max_repeated: float = 0.5
    #: Largest share of words that failed lines may hold.
    max_lost: float = 0.3
    #: A line of more words has to end a sentence somewhere.
    open_line_words: int = 20
    #: Least share of boilerplate in a line's text, or among the sentences of a longer one, that makes it a notice.
    min_notice: float = 0.5
    #: A line with so many separated items is a menu.
    menu_items: int = 4
    #: So many lines in a row, each of so few words and without punctuation, are a menu.
    menu_lines: int = 6
    menu_words: int = 3
    #: Largest share of symbols among a line's characters.
    max_symbols: float = 0.1


def line_fails(line: str, rules: Rules = Rules()) -> bool:
    """Whether a line that holds a word is to be dropped."""
    text = line.strip()
    if len(MENU_BAR.findall(text)) >= rules.menu_items - 1:
        return True
    if len(SYMBOLS.findall(text)) > rules.max_symbols * len(text):
        return True
    lower = text.lower()
    phrases = [m.end() - m.start() for m in BOILERPLATE.finditer(text)] if any(hint in lower for hint in HINTS) else []
    if text.count(" ") + 1 <= rules.open_line_words:
        return bool(phrases) and sum(phrases) >= rules.min_notice * len(text)
    if phrases:
        sentences = [s for s in BETWEEN_SENTENCES.split(text) if s]
        if sum(bool(BOILERPLATE.search(s)) for s in sentences) >= rules.min_notice * len(sentences):
            return True
    return not SENTENCE_END.search(text)


def menu_lines(lines: list[str], rules: Rules = Rules()) -> set[int]:
    """Positions of lines in runs of short ones without punctuation. Blank lines do not end a run."""
    found, run = set(), []
    for i, line in enumerate([*lines, "."]):
        words = len(line.split())
        if words and (words > rules.menu_words or PUNCTUATION.search(line)):
            if len(run) >= rules.menu_lines:
                found.update(run)
            run = []
        elif words:
            run.append(i)
    return found


def repeated_words(words: list) -> int:
    """Words that lie in a 3-word window found more than once, its first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def judge(text: str | None, rules: Rules = Rules()) -> tuple:
    """(clean text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept).

    A null text is judged like an empty one: it has no words and is rejected.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n_words = len(words)
    repeated = repeated_words(words)
    seen, copies, lines, lost = set(), 0, [], 0
    all_lines = text.split("\n")
    menus = menu_lines(all_lines, rules)
    for i, line in enumerate(all_lines):
        n = len(line.encode("utf-8", "replace").split())
        if n:
            copies += line in seen
            seen.add(line)
            if i in menus or line_fails(line, rules):
                lost += n
                continue
        lines.append(line)
    base_failed = n_words < rules.min_words or repeated > rules.max_repeated * n_words
    return ("\n".join(lines), n_words, len(text) - len(SPACES.findall(text)), len(SYMBOLS.findall(text)), copies,
            repeated, base_failed, not base_failed and lost <= rules.max_lost * n_words)


VERDICTS = ("doc_id long, clean_text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, base_failed boolean, kept boolean")


def judge_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One verdict for each row of ``docs`` (doc_id, text), whatever its doc_id; other columns are ignored."""
    ship_package(docs.sparkSession)
    names = [c.split()[0] for c in VERDICTS.split(", ")]
    types = [pa.int64(), pa.string()] + [pa.int64()] * 5 + [pa.bool_()] * 2

    def judged(batches):
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                found = zip(*(judge(t, rules) for t in part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0)] + [pa.array(c, t) for c, t in zip(found, types[1:])], names)

    return docs.select("doc_id", "text").mapInArrow(judged, VERDICTS)


def clean_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, with their failed lines removed and all their columns.

    ``n_chars``, if there is one, is the length of the cleaned text.
    """
    ship_package(docs.sparkSession)
    names = docs.columns

    def cleaned(batches):
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                found = [judge(t, rules) for t in part.column(names.index("text")).to_pylist()]
                keep = [k for k, f in enumerate(found) if f[-1]]
                columns = dict(zip(names, part.take(pa.array(keep, pa.int64())).columns))
                columns["text"] = pa.array([found[k][0] for k in keep], pa.string())
                if "n_chars" in columns:
                    columns["n_chars"] = pa.array([len(found[k][0]) for k in keep], columns["n_chars"].type)
                yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(cleaned, docs.schema)
