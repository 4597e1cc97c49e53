"""Word-level byte-pair encoding and decoding with a compiled lexicon of the corpus's frequent words."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import unicodedata
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from furrow.llm import lexicon
from furrow.llm.frequent import letter_words, most_frequent
from furrow.llm.merges import Merger, load_tokenizer
from furrow.llm.store import Store, map_columns, write_file

LEXICON_WORDS = 50_000
_CACHE_PIECES = 600_000


class WordTokenizer:
    """Encodes whole texts as the tokenizer file says: NFC, lower case, white space dropped, words merged with an end mark.

    The file's own split pattern is used. A text is cut at blanks and line
    ends first; neither is ever part of a token, so each piece is encoded
    once and its ids are reused.
    """

    def __init__(self, spec: dict, compiled=None):
        self.merger = Merger(spec["model"])
        self.lexicon = lexicon.Lexicon(compiled if compiled is not None else lexicon.build({}))
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = [""] * (max([*spec["model"]["vocab"].values(), *self.special.values()]) + 1)
        for token, i in (*spec["model"]["vocab"].items(), *self.special.items()):
            self.tokens[i] = token
        self.known: dict[str, tuple[bytes, str]] = {}

    def split(self, piece: str) -> list[bytes | int]:
        """Words of a piece as bytes, and special tokens as ids."""
        if "<" in piece and (parts := self.cut.split(piece))[1:]:
            return [w for p in parts for w in ([self.special[p]] if p in self.special else self.split(p))]
        if piece.isascii():
            if piece.isalpha():
                return [piece.lower().encode()]
        else:
            # Capital sigma becomes the plain small one everywhere, also at a word's end.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        return [w.encode() for w in self.words.findall(piece.lower())]

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct words: from the lexicon where it has them, merged where not."""
        places = self.lexicon.places(words)
        ids, ends = self.lexicon.ids, self.lexicon.ends
        out = {words[i]: ids[ends[p] : ends[p + 1]].tobytes() for i, p in enumerate(places.tolist()) if p >= 0}
        rest = [words[i] for i in np.flatnonzero(places < 0).tolist()]
        out.update(zip(rest, self.merger.encode(rest)))
        return out

    def learn(self, pieces: list[str]) -> None:
        """Add the ids and the decoded text of new pieces."""
        split = [self.split(p) for p in pieces]
        known = self.encode_words(list({w for words in split for w in words if isinstance(w, bytes)}))
        known |= {i: np.uint32(i).tobytes() for i in self.special.values()}
        ids = [known[words[0]] if len(words) == 1 else b"".join([known[w] for w in words]) for words in split]
        tokens = list(map(self.tokens.__getitem__, np.frombuffer(b"".join(ids), "<u4").tolist()))
        start = 0
        for piece, own in zip(pieces, ids):
            stop = start + len(own) // 4
            self.known[piece] = own, " ".join(tokens[start:stop]) + " " if own else ""
            start = stop

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids: their tokens joined by blanks."""
        return " ".join([self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])

    def encode_texts(self, texts: list[str | None]) -> tuple[list[bytes], list[str]]:
        """Ids and decoded text of each whole text."""
        if len(self.known) > _CACHE_PIECES:
            self.known = {}
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        found = [list(map(self.known.get, pieces)) for pieces in split]
        self.learn(list({p for ps, vs in zip(split, found) if None in vs for p, v in zip(ps, vs) if v is None}))
        encoded, decoded = [], []
        for pieces, values in zip(split, found):
            if None in values:
                values = [v or self.known[p] for p, v in zip(pieces, values)]
            encoded.append(b"".join([v[0] for v in values]))
            decoded.append("".join([v[1] for v in values])[:-1])
        return encoded, decoded


def compile_lexicon(spec: dict, words: list[str]) -> bytes:
    """A lexicon file of ``words`` as this tokenizer would see and encode them."""
    tokenizer = WordTokenizer(spec)
    seen = list({w for word in words for w in tokenizer.split(word) if isinstance(w, bytes)})
    return lexicon.build({w: np.frombuffer(i, "<u4").tolist() for w, i in tokenizer.encode_words(seen).items()})


def write_lexicon(spark: SparkSession, docs: DataFrame, spec) -> str:
    """Compile the corpus's frequent words in one task, write the file to the shared folder, and return its path."""
    store = Store(spark, "word-tokens")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = sorted(w for batch in batches for w in batch.column("word").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([compile_lexicon(spec.value, words)], pa.binary())], names=["lexicon"])

    words = most_frequent(store, letter_words(docs), LEXICON_WORDS).repartition(1)
    path = f"{store.path}/lexicon-{uuid.uuid4().hex}"
    built = words.mapInArrow(build, "lexicon binary").first()
    write_file(spark, path, bytes(built.lexicon) if built else lexicon.build({}))
    return path


_LOADED: dict[str, WordTokenizer] = {}


def _encode(cols: dict, name: str, spec) -> dict:
    if name not in _LOADED:
        _LOADED.clear()
        _LOADED[name] = WordTokenizer(spec.value, np.memmap(SparkFiles.get(name), np.uint8, "r"))
    ids, texts = _LOADED[name].encode_texts(cols["text"].to_pylist())
    counts = pa.array([len(i) // 4 for i in ids], pa.int64())
    return {**cols, "n_tokens": counts, "token_ids": pa.array(ids, pa.binary()), "decoded": pa.array(texts, pa.string())}


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every whole text of ``docs`` (doc_id, text) with a word-level BPE tokenizer file.

    Returns doc_id, n_tokens, token_ids (binary, little-endian unsigned
    32-bit) and decoded (the text that the ids stand for), one row per input
    row, repeated rows included. A null text counts as empty; an empty text
    has no ids. Special tokens written in a text become their ids.

    The frequent words of the whole corpus are encoded once and compiled
    into a lexicon file of a few MB in the shared folder. Spark copies it to
    each executor, also to those that start later, and Python workers
    memory-map it. Other words are merged exactly.
    """
    shared = spark.sparkContext.broadcast(load_tokenizer(tokenizer_file))
    path = write_lexicon(spark, docs, shared)
    spark.sparkContext.addFile(path)
    name = path.rsplit("/", 1)[1]
    schema = "doc_id long, n_tokens long, token_ids binary, decoded string"
    return map_columns(docs.select("doc_id", "text"), _encode, schema, name, shared)
