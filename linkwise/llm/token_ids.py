"""BPE token ids of whole corpora, by cutting texts where no merge can reach.

A pair of bytes that never occurs inside any token of the vocabulary can't be merged across. Where
such a pair also ends a word for the tokenizer, the text is cut. What lies between cuts is encoded
on its own, once for as long as a process remembers it, and the results are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from itertools import pairwise
from types import ModuleType

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkwise.llm.words import LOWER, SPACE, chunks, span_hashes, text_bytes

#: Bytes of fragments' hashes and ids that a process remembers; beyond it the process starts anew, so memory is bounded.
MOST_KEPT = 16 << 20
#: Bytes of text that are encoded at once.
AT_ONCE = 1 << 19
#: Latin letters that are one word together, with nothing to normalize but case.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Byte-level vocabularies write bytes without a visible Latin-1 sign as the code points from 256 on, in order.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


def cut_table(tokenizer_json: str) -> np.ndarray:
    """For every pair of bytes, whether a text can be cut between them.

    Letters, digits and other signs are words of their own to the tokenizer, except that a mark and
    letters can form one (``'s``); such pairs occur in the vocabulary and aren't cut. Bytes beyond
    ASCII may combine with what stands before them, so only white space and digits are cut from them.
    """
    kind = np.full(256, 3)
    kind[48:58] = 1
    kind[97:123] = kind[65:91] = 2
    kind[128:] = 4
    kind[SPACE] = 0
    a, b = kind[:, None], kind[None, :]
    cut = (a != b) & (a < 4) & (b < 4) | (a == 0) ^ (b == 0) | (a == 1) & (b == 1) | (a == 4) & (b == 1)
    spec = json.loads(tokenizer_json)
    inside = np.zeros((256, 256), bool)
    for token in [*spec["model"]["vocab"], *(t["content"] for t in spec["added_tokens"])]:
        data = np.frombuffer(token.removesuffix("</w>").encode(), np.uint8)
        inside[data[:-1], data[1:]] = True
    return cut & ~inside[LOWER[:, None], LOWER[None, :]]


def fragments(buf: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of everything between cuts, without white space."""
    word = ~SPACE[buf]
    free = cut[buf[:-1], buf[1:]] | (word[1:] != word[:-1])
    return np.flatnonzero(word & np.append(True, free)), np.flatnonzero(word & np.append(free, True)) + 1


class Pool:
    """Pieces of an array, laid end to end and fetched by number."""

    def __init__(self, kind: type):
        self.data, self.at = np.zeros(0, kind), np.zeros(1, np.int64)

    def add(self, data: np.ndarray, sizes: list[int]) -> None:
        self.at = np.append(self.at, self.at[-1] + np.cumsum(sizes, dtype=np.int64))
        self.data = np.append(self.data, data)

    def fetch(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces one after another, and where each starts, with the end as the last."""
        sizes = self.at[which + 1] - self.at[which]
        to = np.append(0, np.cumsum(sizes))
        return self.data[np.repeat(self.at[which] - to[:-1], sizes) + np.arange(to[-1])], to


class Encoder:
    """Encodes fragments, remembering the ids of those seen by their hash. ``written`` has every id's token and a space."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.written = Pool(np.uint8)
        words = [f"{self.tokenizer.id_to_token(i)} ".encode() for i in range(self.tokenizer.get_vocab_size())]
        self.written.add(np.frombuffer(b"".join(words), np.uint8), [len(w) for w in words])
        self.forget()

    def forget(self) -> None:
        self.hashes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids = Pool(np.uint32)

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Number of every hash in ``ids``, -1 for one not seen yet."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.number[at], -1)

    def encode(self, buf: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of every fragment in ``ids``."""
        which, distinct = pd.factorize(span_hashes(buf, start, end))
        if self.hashes.nbytes + self.number.nbytes + self.ids.data.nbytes + self.ids.at.nbytes > MOST_KEPT:
            self.forget()
        number = self.known(distinct)
        new = np.flatnonzero(number < 0)
        if len(new):
            first = np.zeros(len(distinct), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            number[new] = len(self.ids.at) - 1 + np.arange(len(new))
            self.learn([buf[a:b].tobytes() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)])
            hashes = np.append(self.hashes, distinct[new])
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.number = hashes[order], np.append(self.number, number[new])[order]
        return number[which]

    def learn(self, parts: list[bytes]) -> None:
        words = [part.decode() for part in parts]
        other = [w for w in words if not PLAIN.fullmatch(w)]
        other = {w: e.ids for w, e in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False), strict=True)}
        ids, sizes = array("I"), []
        for word in words:
            before = len(ids)
            if word in other:
                ids.extend(other[word])
            else:
                word = word.lower()
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids.extend([t.id for t in self.tokenizer.model.tokenize(word)])
            sizes.append(len(ids) - before)
        self.ids.add(np.frombuffer(ids, np.uint32), sizes)


def encoder(spec: str) -> Encoder:
    """The encoder of this Python process. Tasks that follow each other in it find what earlier ones learnt."""
    home = sys.modules.setdefault("linkwise_encoders", ModuleType("linkwise_encoders")).__dict__
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in home:
        home[key] = Encoder(spec)
    return home[key]


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = True) -> DataFrame:
    """Token ids of every text, and the text they decode to, as the tokenizers library gives them.

    Returns one row per input row: the id, ``ids`` (32-bit little-endian, one after another) and ``decoded``, which is null without ``decode``. Special
    tokens are only those written in a text. The vocabulary must be a BPE with word ends that drops white space.

    A null, empty or blank text has no ids and decodes to an empty text. Ids may be null or repeat; an empty table
    gives an empty result. Columns other than the two named ones aren't used. The driver reads the tokenizer file.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    cut = cut_table(spec)
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(shared.value)
        for batch in batches:
            texts = text_bytes(batch["text"])
            for a, b in chunks(texts, AT_ONCE):
                buf = np.frombuffer(b"\n".join(texts[a:b]) + b"\n", np.uint8)
                start, end = fragments(buf, cut)
                which = known.encode(buf, start, end)
                edge = np.searchsorted(start, np.cumsum([0, *(len(t) + 1 for t in texts[a:b])]))
                ids, at = known.ids.fetch(which)
                edge = at[edge]
                decoded = [None] * (b - a)
                if decode:
                    words, at = known.written.fetch(ids)
                    decoded = [words[i:max(i, j - 1)].tobytes() for i, j in pairwise(at[edge].tolist())]
                ids = [ids[i:j].tobytes() for i, j in pairwise(edge.tolist())]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(a, b - a), pa.array(ids, pa.binary()),
                                                  pa.array(decoded, pa.binary()).cast(pa.string())], ["id", "ids", "decoded"])

    rows = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    return rows.mapInArrow(encoded, f"id {dict(rows.dtypes)['id']}, ids binary, decoded string").withColumnRenamed("id", id_col)


def token_digest(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    return encode(docs, tokenizer_file).selectExpr("doc_id", "cast(octet_length(ids) / 4 as long) as n_tokens",
                                                   "sha2(ids, 256) as ids_sha256", "sha2(decoded, 256) as decoded_sha256")


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token ids of every document with the vocabulary in the folder that TOKENIZER_DIR names, as digests."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return token_digest(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
