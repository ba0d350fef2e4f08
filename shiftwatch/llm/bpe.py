"""Byte-level BPE over whole texts, in fragments between cuts that no token can span."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

# Fragments whose ids a worker remembers, and bytes of text that it works on at once.
REMEMBERED = 300_000
CHUNK_BYTES = 1 << 21


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encodes and decodes with one vocabulary.

    A byte pair that occurs inside no token of the vocabulary, special ones included, marks a place
    that no merge can cross. Text is cut there and each fragment is encoded by itself, once for all
    its repetitions. Two kinds of such places are left uncut, because the split into words that comes
    before merging looks past them: after white space, and before an apostrophe that follows
    anything but an ASCII letter or digit.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        alphabet = byte_alphabet()
        tokens = {i: bytes(map(alphabet.__getitem__, t)) for t, i in spec["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, list[int]] = {}

        cut = np.ones((256, 256), dtype=bool)
        for token in tokens.values():
            pair = np.frombuffer(token, "uint8")
            cut[pair[:-1], pair[1:]] = False
        cut[:, 0x80:0xC0] = False  # inside a character
        spaces = [c.encode() for c in map(chr, range(0x3001)) if c.isspace() or c == "᠎"]
        cut[[s[0] for s in spaces if len(s) == 1], :] = False
        word = [b for b in range(128) if chr(b).isalnum()]
        cut[[b for b in range(256) if b not in word], ord("'")] = False
        self.cut = cut
        self.space_ends = np.zeros((256, 256), dtype=bool)
        for s in spaces:
            if len(s) > 1:
                self.space_ends[s[-2], s[-1]] = True

    def fragments(self, text: bytes) -> list[bytes]:
        """The parts of `text` between cuts, in order."""
        if not text:
            return []
        data = np.frombuffer(text, "uint8")
        cut = self.cut[data[:-1], data[1:]]
        cut[1:] &= ~self.space_ends[data[:-2], data[1:-1]]
        ends = (np.flatnonzero(cut) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)])]

    def encode(self, texts: list[bytes]) -> list[list[int]]:
        """Ids of each text."""
        parts = [self.fragments(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := list(set(chain.from_iterable(parts)).difference(self.known)):
            found = self.tokenizer.encode_batch_fast([f.decode() for f in new], add_special_tokens=False)
            self.known.update(zip(new, (e.ids for e in found)))
        return [list(chain.from_iterable(map(self.known.__getitem__, p))) for p in parts]

    def decode(self, ids: list[int]) -> str:
        """Text of `ids`; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def chunks(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Row ranges of about `limit` bytes each, one row at least."""
    block = np.cumsum(sizes) // limit
    starts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist()]
    return list(zip(starts, [*starts[1:], len(sizes)]))


def encode(text: Column | str, vocabulary: str) -> Column:
    """Token ids of a text column; a null text has none.

    `vocabulary` is the content of a byte-level BPE file in the tokenizers library's JSON format.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encode_all(texts, codec(vocabulary))[0]

    # Else Spark encodes a text again for each function in Python that takes its ids.
    return ids.asNondeterministic()(text)


def encode_and_check(text: Column | str, vocabulary: str) -> Column:
    """A struct of the token ids of a text column (`ids`) and whether they decode to the same text (`exact`)."""

    @F.arrow_udf("struct<ids:array<int>,exact:boolean>")
    def checked(texts: pa.Array) -> pa.Array:
        ids, exact = encode_all(texts, codec(vocabulary), lambda decoded, text: decoded.encode() == text)
        return pa.StructArray.from_arrays([ids, pa.array(exact, pa.bool_())], ["ids", "exact"])

    return checked(text)


def encode_and_decode(text: Column | str, vocabulary: str) -> Column:
    """A struct of the token ids of a text column (`ids`) and the text decoded from them (`text`).

    One worker does both. With `encode` and `decode` each core has two, each with a vocabulary and texts in memory.
    """

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def ids(texts: pa.Array) -> pa.Array:
        found, decoded = encode_all(texts, codec(vocabulary), lambda decoded, text: decoded)
        return pa.StructArray.from_arrays([found, pa.array(decoded, pa.string())], ["ids", "text"])

    # Else Spark encodes a text again for each use of the struct.
    return ids.asNondeterministic()(text)


def encode_all(texts: pa.Array, own: Codec, read_back: Callable[[str, bytes], object] | None = None) -> tuple[pa.Array, list]:
    """Token ids of `texts` and, if asked for, what `read_back` makes of each decoded text and its original. Nulls count as empty."""
    lengths, values, results = [0], [], []
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    for start, end in chunks(np.diff(np.frombuffer(texts.buffers()[1], "int64")[texts.offset : texts.offset + len(texts) + 1]), CHUNK_BYTES) if len(texts) else []:
        part = texts[start:end].to_pylist()
        found = own.encode(part)
        lengths += map(len, found)
        values.append(np.fromiter(chain.from_iterable(found), "int32"))
        if read_back:
            results += [read_back(own.decode(ids), text) for ids, text in zip(found, part)]
    ids = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.concatenate([*values, np.empty(0, "int32")])))
    return ids, results


def decode(ids: Column | str, vocabulary: str) -> Column:
    """Text of a column of token ids; null ids give an empty text."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        own = codec(vocabulary)
        return pa.array([own.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in lists], pa.string())

    return text(ids)


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's content, by default of byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document, number and digest of its token ids, and digest of the text decoded from them."""
    return docs.select("doc_id", encode_and_decode("text", vocabulary).alias("t")).select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("t.text", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of all documents."""
    return token_digests(table(spark, folder, "documents"), read_vocabulary())
