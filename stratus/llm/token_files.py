"""Binary files of token ids, in which a training job finds any document directly.

A file holds the ids of many documents, one after the other, as little-endian unsigned 16-bit
integers (32-bit for vocabularies over 65,536). Behind them stand, as Elias-Fano codes, the end of
every document and the document ids, then a JSON footer, its length as 8 bytes, and MAGIC.
Documents are in ascending order of their id over all files; the table of files that ``write_tokens``
returns says in which order the files follow and where each begins.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.common import save
from stratus.llm.elias_fano import EliasFano
from stratus.session import run_folder

MAGIC = b"TOKENS01"
#: A file is closed once it has so many ids.
FILE_TOKENS = 1 << 26
#: Words whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 800_000
#: Ids read at a time.
READ_TOKENS = 1 << 22

_FILES = "part long, seq long, path string, n_docs long, n_tokens long"


class Encoder:
    """Token ids of texts.

    Where a tokenizer drops white space, a text's ids are those of its words in a row. Most words are
    frequent, so the ids of each word are kept and looked up the next time.
    """

    def __init__(self, path: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        wide = max(self._tokenizer.get_vocab_size(), end_id + 1) > 1 << 16
        self.dtype = np.dtype("<u4" if wide else "<u2")
        self._end = np.array([end_id], self.dtype).tobytes()
        self._words: dict[bytes, bytes] = {}
        one, two, both = self._encode([b"a1.", b"B", b" a1.\n\tB "])
        self._by_words = both == one + two
        # Many tokenizers put letters in lower case, pass a word of plain letters to their model as it is, and
        # split a full stop or comma off. Then fewer words are different, and most skip the general, slower way.
        self._stops = dict(zip((b".", b","), self._encode([b".", b","])))
        trials = (b"plain", b"Letters", b"UPPER", b"ends.", b"Ends,")
        self._direct = [self._plain(t) for t in trials] == self._encode(list(trials))
        # Special tokens are found in the text as it is, so a text that would gain one keeps its letter case.
        self._special = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _plain(self, word: bytes) -> bytes | None:
        """The ids of ASCII letters, with or without a full stop or comma behind; None for other words."""
        core, stop = (word[:-1], word[-1:]) if word[-1:] in self._stops else (word, b"")
        if not core.isalpha():
            return None
        core = core.lower()
        ids = self._words.get(core)
        if ids is None:
            found = [t.id for t in self._tokenizer.model.tokenize(core.decode())]
            ids = self._words[core] = struct.pack(f"<{len(found)}{'H' if self.dtype.itemsize == 2 else 'I'}", *found)
        return ids + self._stops[stop] if stop else ids

    def _learn(self, words: list[bytes]) -> None:
        if self._direct:
            self._words.update([(w, ids) for w in words if (ids := self._plain(w)) is not None])
            words = [w for w in words if w not in self._words]
        self._words.update(zip(words, self._encode(words)))

    def _lower(self, text: bytes) -> bytes:
        """The text with A to Z in lower case, where that leaves its ids as they are."""
        lower = text.lower()
        return text if any(special in lower for special in self._special) else lower

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, with the end id behind them, as bytes of the file's integers."""
        if not self._by_words:
            return [ids + self._end for ids in self._encode(texts)]
        words = [text.split() for text in (map(self._lower, texts) if self._direct else texts)]  # bytes split at ASCII white space only
        new = list(set().union(*words) - self._words.keys())
        if len(self._words) + len(new) > REMEMBERED_WORDS:
            self._words.clear()
            new = list(set().union(*words))
        self._learn(new)
        look = self._words.__getitem__
        return [b"".join(map(look, w)) + self._end for w in words]


@lru_cache(1)
def _encoder(path: str, end_id: int) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path, end_id)


@dataclass
class _File:
    """A token file being written."""

    folder: str
    part: int
    seq: int
    dtype: np.dtype
    lengths: list[int] = field(default_factory=list)
    ids: list[int | None] = field(default_factory=list)

    def __post_init__(self) -> None:
        # A repeated task writes under a new name; only files in the returned table count.
        self._fs, folder = fs.FileSystem.from_uri(self.folder)
        self._fs.create_dir(folder)
        name = f"{self.part:06d}-{self.seq:04d}-{uuid.uuid4().hex[:8]}.tokens"
        self.path = f"{self.folder}/{name}"
        self._out = self._fs.open_output_stream(f"{folder}/{name}")

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._out.write(ids)
        self.ids.append(doc_id)
        self.lengths.append(len(ids) // self.dtype.itemsize)

    def close(self) -> dict[str, Any]:
        ends = np.cumsum(self.lengths)
        known = [i for i in self.ids if i is not None]
        first = known[0] if known else 0
        codes = [EliasFano.encode(x).to_bytes() for x in (ends, np.array([i - first for i in known], np.uint64))]
        footer = {"dtype": self.dtype.str, "ids_bytes": int(ends[-1]) * self.dtype.itemsize, "null_ids": len(self.ids) - len(known)}
        footer |= {"first_id": first, "ends_bytes": len(codes[0]), "doc_ids_bytes": len(codes[1])}
        text = json.dumps(footer).encode()
        self._out.write(b"".join((*codes, text, len(text).to_bytes(8, "little"), MAGIC)))
        self._out.close()
        return {"part": self.part, "seq": self.seq, "path": self.path, "n_docs": len(self.ids), "n_tokens": int(ends[-1])}


def _writer(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, end_id)
        part, files, out, size = TaskContext.get().partitionId(), [], None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = rows.column("text").fill_null("").cast(pa.binary()).to_pylist()
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                    if out is None:
                        out, size = _File(folder, part, len(files), encoder.dtype), 0
                    out.add(doc_id, ids)
                    size += len(ids) // encoder.dtype.itemsize
                    if size >= FILE_TOKENS:
                        files.append(out.close())
                        out = None
        if out is not None:
            files.append(out.close())
        if files:
            yield pa.RecordBatch.from_pylist(files)

    return run


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Writes the token ids of all documents and returns the table of files.

    docs has doc_id (long) and text. tokenizer is the path of a tokenizers JSON file that every
    executor can read. A null text is empty and holds just the end id; null ids come first; repeated
    ids stay side by side. folder defaults to a new one in the shared checkpoint folder. The result
    has part, seq, path, n_docs, n_tokens and first_token, the number of ids in the files before.
    """
    folder = folder or run_folder(spark, "tokens")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = save(spark, ordered.mapInArrow(_writer(folder, tokenizer, end_id), _FILES), "token-files")
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class TokenFile:
    """A token file opened for reading."""

    def __init__(self, path: str) -> None:
        system, inner = fs.FileSystem.from_uri(path)
        self._file = system.open_input_file(inner)
        size = self._file.size()
        tail = self._file.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is no complete token file")
        length = int.from_bytes(tail[:8], "little")
        self.footer = json.loads(self._file.read_at(length, size - 16 - length))
        self.dtype = np.dtype(self.footer["dtype"])
        at = self.footer["ids_bytes"]
        self.ends = EliasFano.from_bytes(self._file.read_at(self.footer["ends_bytes"], at))
        self._ids = EliasFano.from_bytes(self._file.read_at(self.footer["doc_ids_bytes"], at + self.footer["ends_bytes"]))

    def doc_ids(self) -> list[int | None]:
        return [None] * self.footer["null_ids"] + [int(i) + self.footer["first_id"] for i in self._ids.values()]

    def document(self, k: int) -> np.ndarray:
        """The ids of the k-th document of the file."""
        start = self.ends.select(k - 1) if k else 0
        return self.read(start, self.ends.select(k))

    def read(self, start: int, end: int) -> np.ndarray:
        width = self.dtype.itemsize
        return np.frombuffer(self._file.read_at((end - start) * width, start * width), self.dtype)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Id, start and token ids of every document, read in runs of about READ_TOKENS ids."""
        ends, ids, k = self.ends.values().astype(np.int64), self.doc_ids(), 0
        while k < len(ids):
            start = int(ends[k - 1]) if k else 0
            stop = max(int(np.searchsorted(ends, start + READ_TOKENS, "right")), k + 1)
            tokens = self.read(start, int(ends[stop - 1]))
            for i in range(k, stop):
                a = int(ends[i - 1]) if i else 0
                yield ids[i], a, tokens[a - start : int(ends[i]) - start]
            k = stop


def _reader(digest: bool):
    import zlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                out, size = [], 0
                for doc_id, start, ids in TokenFile(row["path"]).documents():
                    last = {"ids_crc32": zlib.crc32(ids.astype("<u4"))} if digest else {"ids": ids.astype(np.int64)}
                    out.append({"doc_id": doc_id, "start": row["first_token"] + start, "n_tokens": len(ids)} | last)
                    size += 1 if digest else 1 + len(ids)
                    if size >= 1 << 17:
                        yield pa.RecordBatch.from_pylist(out)
                        out, size = [], 0
                if out:
                    yield pa.RecordBatch.from_pylist(out)

    return run


def read_tokens(files: DataFrame, digest: bool = False) -> DataFrame:
    """Every document of the files: doc_id, start (ids before it in all files), n_tokens and ids.

    With digest, ids_crc32 takes the place of ids: the CRC-32 of the ids as little-endian unsigned
    32-bit integers.
    """
    last = "ids_crc32 long" if digest else "ids array<long>"
    spread = files.select("path", "first_token").repartition(max(1, files.count()))
    return spread.mapInArrow(_reader(digest), f"doc_id long, start long, n_tokens long, {last}")
