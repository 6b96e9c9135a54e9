"""Secrets in text: known credential patterns, and values that would be hard to guess.

A value named as a credential is judged by how many guesses an informed attacker needs: the
cheapest way to cut it into words, dates, repeats, keyboard walks and brute-force characters.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from math import log10
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved
from rivulet.llm.words import pieces, split_words

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")

#: More names of credentials, with a value in quotes, or one without white space or quotes.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|auth)[_\x20-]?key)"""
    r"""["']?\x20*(?:=>|:=|[:=]|\x20is\x20)\x20*(?:"(?P<double>[^"\n]{6,})"|'(?P<single>[^'\n]{6,})'|`(?P<tick>[^`\n]{6,})`|["'`]?(?P<bare>[^\s"'`,;<>]{6,}))""",
    re.I | re.A,
)
#: Every pattern but hex runs and access keys needs one of these in the text.
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "key")

KINDS = ("assign", "access", "hex", "guess")

#: Words that people build passwords and placeholders from, the likeliest first.
COMMON_WORDS = (
    "password passwd pass secret token key api admin root user login welcome test example sample changeme "
    "change me default none null true false required your the my letmein master dragon monkey shadow sunshine "
    "princess football baseball superman batman hello love server database prod dev local host"
).split()
_LONGEST_WORD = 24
_LOOKALIKES = str.maketrans("@430157$!", "aaeoistsi")

KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_NEXT_KEYS = {a + b for row in KEYBOARD_ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}

_DATE = re.compile(
    r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])"
    r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d",
    re.A,
)


class Span(NamedTuple):
    """A finding: ``start`` and ``end`` (exclusive) count code points."""

    kind: str
    start: int
    end: int
    log10_guesses: float | None = None


def word_ranks(everyday: Iterable[str] = ()) -> dict[str, int]:
    """The order in which an attacker tries words: COMMON_WORDS, and everyday words, the most frequent
    first, after the thousand or so that passwords are mostly made of."""
    ranks = {word: rank for rank, word in enumerate(everyday, 1000)}
    return ranks | {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}


_USUAL_RANKS = word_ranks()


def _alphabet(char: str) -> int:
    if char == " ":
        return 2  # words have little else between them
    if char.isdigit():
        return 10
    return 26 if char.isalpha() else 33


def guess_cost(value: str, ranks: dict[str, int] = _USUAL_RANKS) -> float:
    """Base-10 logarithm of the guesses that the cheapest cut of ``value`` into parts needs.

    The guesses of neighbouring parts multiply. A word costs its rank, doubled for capitals and
    for look-alike characters; a date the days of a century; a repeat its character and length; a
    keyboard walk its start and length; any other character its alphabet. Each place looks at a
    bounded number of parts, so the time grows with the length of the value.
    """
    size = len(value)
    cost = [0.0] + [float("inf")] * size
    lower = value.lower() if len(value.lower()) == size else value
    plain = lower.translate(_LOOKALIKES)
    same = walk = 0  # where the repeat and the walk around the current place end
    for i in range(size):
        here = cost[i]

        def reach(end: int, guesses: float, here: float = here) -> None:
            cost[end] = min(cost[end], here + log10(guesses))

        reach(i + 1, _alphabet(value[i]))
        for end in range(i + 2, min(size, i + _LONGEST_WORD) + 1):
            if rank := ranks.get(plain[i:end]):
                exact, small = lower[i:end] == plain[i:end], value[i:end] == lower[i:end]
                reach(end, (rank + 1) * (1 if exact else 2) * (1 if small else 2))
        if date := _DATE.match(value, i):
            reach(date.end(), 36_500 if date.end() - i > 4 else 100)
        if same <= i:
            same = i + 1
            while same < size and value[same] == value[i]:
                same += 1
        if same - i >= 3:
            reach(same, _alphabet(value[i]) * (same - i))
        if walk <= i + 1:
            walk = i + 1
            while walk < size and lower[walk - 1] + lower[walk] in _NEXT_KEYS:
                walk += 1
        if walk - i >= 3:
            reach(walk, 40 * (walk - i))
    return cost[size]


def find_secrets(
    text: str | None, min_log10_guesses: float = 10.0, ranks: dict[str, int] = _USUAL_RANKS
) -> list[Span]:
    """All findings in a text, by start and then kind.

    ``assign``: a value of 8 or more plain characters assigned to a credential's name, with the
    name. ``access``: an access key id. ``hex``: 32 or more hex digits. ``guess``: a value that
    is named as a credential and takes at least 10 ** ``min_log10_guesses`` guesses.
    """
    if not text:
        return []
    found = [Span("access", *m.span()) for m in ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    found += [Span("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in CONTEXT_WORDS):
        # short values are dropped after matching: they still use up their text
        found += [Span("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
        for match in CONTEXT.finditer(text):
            value = match.lastgroup or "bare"
            guesses = guess_cost(match[value], ranks)
            if guesses >= min_log10_guesses:
                found.append(Span("guess", *match.span(value), guesses))
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind)))


def frequent_words(docs: DataFrame, text_column: str, limit: int) -> list[str]:
    """The words of letters that occur most often in all texts, the most frequent first, in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "body"):
                counted = split_words(batch.column("body"), strip=string.punctuation).values.value_counts()
                words, counts = counted.field("values"), counted.field("counts")
                size = pc.utf8_length(words)
                usual = pc.and_(pc.utf8_is_alpha(words), pc.and_(pc.greater(size, 2), pc.less_equal(size, _LONGEST_WORD)))
                yield pa.RecordBatch.from_arrays([words.filter(usual), counts.filter(usual)], ["word", "n"])

    words = docs.select(F.col(text_column).alias("body")).mapInArrow(run, "word string, n long")
    top = words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    rows = saved(top, "frequent-words").collect()  # a task, not the driver, merges the partitions' lists
    return [row["word"] for row in sorted(rows, key=lambda row: (-row["n"], row["word"]))]


def scan_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_log10_guesses: float = 10.0,
    vocabulary: int = 20_000,
) -> DataFrame:
    """The id column and ``findings`` (kind, start, end, log10_guesses) of every document.

    The ``vocabulary`` most frequent words of all documents are taken as words that an attacker tries, in
    that order, so ordinary prose about a secret isn't one; the list is broadcast (about 2 MB).
    Whole texts are read. Null and empty texts have no findings. Rows that repeat an id are
    scanned one by one. Other columns are ignored.
    """
    kinds = "array<struct<kind:string,start:long,end:long,log10_guesses:double>>"
    arrow = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("log10_guesses", pa.float64())])
    )

    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(frequent_words(docs, text_column, vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [span._asdict() for span in find_secrets(text.as_py(), min_log10_guesses, ranks.value)]
                for text in batch.column("body")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, arrow)], ["id", "findings"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("body"))
    scanned = source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, findings {kinds}")
    return scanned.withColumnRenamed("id", id_column)
