"""Secrets in whole texts: known forms by pattern, all others by how little their surroundings explain them.

A string that follows a word such as "passphrase" or "bearer" may be a secret
or the name of a variable. Names are made of words that the surrounding text
and the corpus use, so a compressor primed with both needs few more bytes for
them. A random string costs nearly all of its bytes again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.frequent import letter_words, most_frequent
from furrow.llm.store import Store, map_columns

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_LENGTH = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

# Words that make the strings after them suspect; every word of ASSIGNED is among them.
SENSITIVE = re.compile(
    r"pass(?:word|wd|phrase|code)|pwd|secret|token|credential|bearer|authorization|(?:api|access|private|signing|auth)[_-]?key", re.I | re.A
)
# A suspect string starts at most so many code points after such a word.
REACH = 64
SHORTEST = 12
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{%d,}={0,2}" % SHORTEST)
# Letters in one case, or capitalised: a word, never a secret by itself.
WORD = re.compile(r"[A-Za-z]?[a-z]+|[A-Z]+")
# Code points on either side of a string that count as its surroundings.
AROUND = 256
# Share of a string's bytes that must be new for it to be reported. Random hex digits cost about 0.8, names of
# variables made of three or more words about 0.65.
NOVEL_SHARE = 0.72
# The primed dictionary holds at most so many words.
DICTIONARY_WORDS = 6_000


class Novelty:
    """Marginal compressed size of a string, given its surroundings and a dictionary of common words."""

    def __init__(self, words: list[str]):
        content = " ".join(words).encode() or b" " * 8
        primed = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level=12)
        self.compressor = zstandard.ZstdCompressor(level=12, dict_data=primed, write_content_size=False)

    def share(self, text: str, start: int, end: int) -> float:
        """Bytes that text[start:end] adds to its compressed surroundings, by its length.

        Other copies of the string nearby are taken out first, so a secret
        that is written twice stays new.
        """
        own = text[start:end]
        around = (text[max(0, start - AROUND) : start] + "\n" + text[end : end + AROUND]).replace(own, "").encode("utf-8", "replace")
        both = len(self.compressor.compress(around + b"\n" + own.encode()))
        return (both - len(self.compressor.compress(around))) / (end - start)


def known_forms(text: str, suspect: bool) -> list[tuple[int, int, int]]:
    """(start, place in ``KINDS``, end) of the strings found by pattern; ``suspect`` says whether sensitive words occur."""
    found = []
    if suspect:
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(found)


def suspects(text: str, words: list[int]) -> Iterator[tuple[int, int]]:
    """Spans of the strings that start within reach after the sensitive words ending at ``words``, each once."""
    done = 0
    for end in words:
        # The match may be cut short at the end of the reach; the second one takes the whole string.
        for m in CANDIDATE.finditer(text, max(end, done), end + REACH + SHORTEST):
            start, done = CANDIDATE.match(text, m.start()).span()
            if not WORD.fullmatch(text, start, done):
                yield start, done


def scan(text: str, novelty: Novelty) -> list[tuple[int, int, int]]:
    """All secrets of a text as (start, place in ``KINDS``, end), in this order."""
    words = [m.end() for m in SENSITIVE.finditer(text)]
    found = known_forms(text, bool(words))
    if not words:
        return found
    starts, reach = [s for s, _, _ in found], []
    for _, _, end in found:
        reach.append(max(end, reach[-1] if reach else 0))
    for start, end in suspects(text, words):
        before = bisect_left(starts, end)
        if (not before or reach[before - 1] <= start) and novelty.share(text, start, end) >= NOVEL_SHARE:
            found.append((start, len(KINDS) - 1, end))
    return sorted(found)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("secret", pa.string())]))


def _scan(cols: dict, dictionary) -> dict:
    novelty, out = Novelty(dictionary.value), []
    for text in cols["text"].to_pylist():
        found = scan(text, novelty) if text else []
        out.append([{"kind": KINDS[k], "start": a, "end": b, "secret": text[a:b]} for a, k, b in found])
    return {"doc_id": cols["doc_id"], "secrets": pa.array(out, _SPANS)}


def find_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The secrets of every whole text of ``docs`` (doc_id, text).

    Returns doc_id and secrets, an array of (kind, start, end, secret) by
    start, with positions in code points and the end exclusive. Kinds:

    * assign: a value of 8 or more characters given to a password, secret,
      token or API key; the span holds the name too
    * access: a cloud access key id of 16 or more characters
    * hex: 32 or more lower-case hex digits
    * novel: any other string after a sensitive word that is not written like
      a word, and whose bytes are mostly new to a compressor that knows the
      surrounding text and the corpus's common words

    One row per input row, repeated ids included; null and empty texts have
    no secrets. Other columns are not looked at.
    """
    store = Store(spark, "secret-scan")
    words = most_frequent(store, letter_words(docs).where(F.length("word").between(4, 24)), DICTIONARY_WORDS)
    shared = spark.sparkContext.broadcast(sorted(r.word for r in words.collect()))
    fields = "kind: string, start: bigint, end: bigint, secret: string"
    return map_columns(docs.select("doc_id", "text"), _scan, f"doc_id long, secrets array<struct<{fields}>>", shared)
