"""Measures of form of whole texts: length, repetition, letters, symbols and lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import WordReader

#: Shares are of the text's bytes, words or lines, 0 where it has none.
FEATURES = ("log_words", "word_bytes", "distinct_words", "top_word", "same_as_last", "upper", "digits",
            "stops", "symbols", "bars", "other_bytes", "line_words", "repeated_lines", "distinct_pairs")

_CLASSES = {"upper": range(0x41, 0x5B), "digits": range(0x30, 0x3A), "stops": b".,;:?'\"()-",
            "symbols": b"!#$%&*+<=>@[]^_`{}~\\/", "bars": b"|", "other_bytes": range(0x80, 0x100)}
_IS = {name: np.isin(np.arange(256), list(members)) for name, members in _CLASSES.items()}
_LINE_END = frozenset([0x0A])


def _repetition(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text and the count of its most frequent one."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (hashes[1:] != hashes[:-1])]) if len(hashes) else np.empty(0, int)
    most = np.zeros(texts)
    np.maximum.at(most, owner[first], np.diff(np.r_[first, len(hashes)]))
    return np.bincount(owner[first], minlength=texts), most


def measure(texts: pa.Array, reader: WordReader, lines: WordReader) -> np.ndarray:
    """A row of FEATURES for every text; a NULL text counts as empty."""
    n = len(texts)
    words = reader.read(texts)
    count = words.counts()
    per_word = np.maximum(count, 1)
    owner = words.owner()
    distinct, most = _repetition(words.hashes, owner, n)
    joint = owner[1:] == owner[:-1]
    repeated = np.bincount(owner[1:][joint & (words.hashes[1:] == words.hashes[:-1])], minlength=n)
    pairs = words.hashes[1:] * np.uint64(3) + words.hashes[:-1]
    distinct_pairs, _ = _repetition(pairs[joint], owner[1:][joint], n)
    line = lines.read(texts)
    distinct_lines, _ = _repetition(line.hashes, line.owner(), n)
    per_line = np.maximum(line.counts(), 1)

    shares = np.zeros((len(_IS), n))
    size = np.zeros(n)
    for row, value in enumerate(texts.cast(pa.binary())):
        found = np.frombuffer(value.as_py() or b"", np.uint8)
        if len(found):
            size[row] = len(found)
            histogram = np.bincount(found, minlength=256)
            shares[:, row] = [histogram[member].sum() / len(found) for member in _IS.values()]
    by_name = dict(zip(_IS, shares, strict=True)) | {
        "log_words": np.log1p(count), "word_bytes": size / per_word, "distinct_words": distinct / per_word,
        "top_word": most / per_word, "same_as_last": repeated / per_word, "line_words": count / per_line,
        "repeated_lines": 1 - distinct_lines / per_line, "distinct_pairs": distinct_pairs / per_word}
    return np.stack([by_name[name] for name in FEATURES], 1)


def text_features(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, features) of every row, the features as one array in the order of FEATURES."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, lines = WordReader(), WordReader(_LINE_END)
        for batch in batches:
            found = measure(batch["text"], words, lines).astype(np.float32)
            yield pa.record_batch([batch["key"], pa.FixedSizeListArray.from_arrays(found.ravel(), len(FEATURES))
                                   .cast(pa.list_(pa.float32()))], ["key", "features"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(read, f"key {kind}, features array<float>").withColumnRenamed("key", key)
