"""Probability of whole texts under a subword lattice.

A text is a sequence of words (split at ASCII white space, A-Z lower-cased) and
one end mark. The lattice of a word holds an arc for every piece of an existing
tokenizer vocabulary that fits somewhere in it, and one arc for the word as a
whole. Every path through the lattice is a segmentation; the forward recursion
sums the probability of all of them in log space. Since pieces never cross a
word's edge, the probability of a text is the product over its words, so each
distinct word is worked out once however often it occurs.

The weights come from the learning texts: a word's arc has its count less an
absolute discount, and what the discounts free is spelled with pieces, whose
unigram scores are their shares in the tokenizer's own segmentation of the
distinct words. All probabilities of words and the end mark sum to one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.words import mix
from ledgerline.sources.staging import stage

#: Words that make up this share of all learning tokens are scored inside the scan of the texts;
#: there are at most 1 / HEAD_SHARE of them. All others meet their scores in a join.
HEAD_SHARE = 1e-5
_HEAD_WORD_BYTES = 64
_FLUSH_WORDS = 200_000
_CELLS = 200_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LN10 = math.log(10)


class PieceVocabulary:
    """The pieces of a sentencepiece model as byte strings; some begin a word, the rest continue it."""

    MARK = "▁"

    def __init__(self, model_file: str) -> None:
        self.processor = SentencePieceProcessor(model_file=model_file)

    def pieces(self) -> list[tuple[bool, bytes] | None]:
        """(begins a word, bytes) by piece id; None for marks that stand for no text."""
        out: list[tuple[bool, bytes] | None] = []
        for number in range(self.processor.get_piece_size()):
            piece = self.processor.id_to_piece(number)
            if self.processor.is_byte(number):
                out.append((False, bytes([int(piece[3:5], 16)])))
            elif self.processor.is_control(number) or self.processor.is_unknown(number):
                out.append(None)
            else:
                out.append((piece.startswith(self.MARK), piece.removeprefix(self.MARK).encode()))
        return out


@dataclass(frozen=True)
class SpellingModel:
    """Natural-log scores of the pieces that begin a word, of those that continue it, and of stopping."""

    begin: dict[bytes, float]
    go_on: dict[bytes, float]
    stop: float

    @classmethod
    def from_counts(cls, pieces: Sequence[tuple[bool, bytes] | None], counts: dict[int, int],
                    words: int, pseudo_count: float = 0.1) -> SpellingModel:
        """Scores are shares of the counts; every piece and every single byte gets `pseudo_count` more."""
        begin: dict[bytes, float] = {b"": pseudo_count}
        go_on: dict[bytes, float] = {bytes([b]): pseudo_count for b in range(256)}
        for number, piece in enumerate(pieces):
            if piece and piece[1] == piece[1].lower() and (piece[0] or piece[1]):
                table = begin if piece[0] else go_on
                table[piece[1]] = table.get(piece[1], 0.0) + counts.get(number, 0) + pseudo_count
        first, later = sum(begin.values()), sum(go_on.values()) + words + pseudo_count
        return cls({p: math.log(n / first) for p, n in begin.items()},
                   {p: math.log(n / later) for p, n in go_on.items()},
                   math.log((words + pseudo_count) / later))


class Speller:
    """The forward recursion over many words at once."""

    def __init__(self, model: SpellingModel) -> None:
        self._stop, self._empty = model.stop, model.begin[b""]
        self._value = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
        self._begin = self._by_length(model.begin)
        self._go_on = self._by_length(model.go_on)

    def _by_length(self, scores: dict[bytes, float]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        out = {}
        for length in sorted({len(p) for p in scores if p}):
            pieces = [p for p in scores if len(p) == length]
            codes = self._prefixes(np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, length))[:, -1]
            order = np.argsort(codes)
            out[length] = codes[order], np.array([scores[p] for p in pieces])[order]
        return out

    def _prefixes(self, letters: np.ndarray) -> np.ndarray:
        """Fingerprints of all prefixes, the empty one first."""
        out = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
        for k in range(letters.shape[1]):
            out[:, k + 1] = out[:, k] * _BASE + self._value[letters[:, k]]
        return out

    @staticmethod
    def _look_up(table: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(table[0], codes), len(table[0]) - 1)
        return np.where(table[0][at] == codes, table[1][at], -np.inf)

    def _forward(self, letters: np.ndarray) -> np.ndarray:
        """Log probability of reaching each position, for words padded to one width."""
        rows, width = letters.shape
        prefix = self._prefixes(letters)
        reach = np.full((rows, width + 1), -np.inf)
        reach[:, 0] = self._empty
        for length, table in self._begin.items():
            if length <= width:
                reach[:, length] = self._look_up(table, prefix[:, length])
        block = max(64, _CELLS // rows)
        for start in range(1, width + 1, block):
            ends = np.arange(start, min(start + block, width + 1))
            arcs = {}
            for length, table in self._go_on.items():
                if length <= ends[-1]:
                    own = ends[ends >= length]
                    power = np.uint64(pow(int(_BASE), length, 1 << 64))
                    arcs[length] = own[0], self._look_up(table, prefix[:, own] - prefix[:, own - length] * power)
            for end in ends:
                for length, (first, score) in arcs.items():
                    if length <= end:
                        np.logaddexp(reach[:, end], reach[:, end - length] + score[:, end - first], out=reach[:, end])
        return reach

    def scores(self, words: Sequence[bytes]) -> np.ndarray:
        """Natural-log probability of spelling each word, summed over all segmentations."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order, out, first = np.argsort(lengths, kind="stable"), np.empty(len(words)), 0
        while first < len(words):
            last = min(first + max(1, _CELLS // 16), len(words))
            while last - first > 1 and (last - first) * lengths[order[last - 1]] > _CELLS:
                last = first + max(1, (last - first) // 2)
            own = order[first:last]
            width = int(lengths[own[-1]])
            letters = np.frombuffer(b"".join(words[i].ljust(width, b" ") for i in own), np.uint8).reshape(-1, width)
            out[own] = self._forward(letters)[np.arange(len(own)), lengths[own]] + self._stop
            first = last
        return out


def _tokens(text: bytes | None) -> list[bytes]:
    return text.lower().split() if text else []


def word_counts(texts: DataFrame, kinds: int) -> DataFrame:
    """(word, n array) for every distinct word; n[k] counts it in the learning texts of kind k.

    `texts` has `text` and `kind`, a number below `kinds`, or NULL for a text that is not learned from.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Counter[bytes]] = {k: Counter() for k in range(-1, kinds)}

        def flush() -> Iterator[pa.RecordBatch]:
            for kind, words in found.items():
                yield pa.record_batch([pa.array(words.keys(), pa.binary()), pa.array([kind] * len(words), pa.int32()),
                                       pa.array(words.values(), pa.int64())], ["word", "kind", "n"])
                words.clear()

        for batch in batches:
            for line, kind in zip(batch["text"].cast(pa.binary()), batch["kind"].to_pylist(), strict=True):
                found[-1 if kind is None else kind].update(_tokens(line.as_py()))
                if sum(map(len, found.values())) > _FLUSH_WORDS:
                    yield from flush()
        yield from flush()

    each = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)) for k in range(kinds)]
    return (texts.select("text", "kind").mapInArrow(count, "word binary, kind int, n long")
            .groupBy("word").agg(F.array(*each).alias("n")))


def _piece_counts(words: DataFrame, vocabulary: PieceVocabulary) -> dict[int, int]:
    """How often each piece stands in the tokenizer's segmentation of the distinct words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary.processor.get_piece_size(), np.int64)
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch["word"].to_pylist()]
            for first in range(0, len(texts), 10_000):
                ids = vocabulary.processor.encode(texts[first : first + 10_000], num_threads=1)
                total += np.bincount(np.fromiter((i for word in ids for i in word), np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["piece", "n"])

    rows = words.select("word").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return {row.piece: row.n for row in rows.collect()}


@dataclass(frozen=True)
class TokenTotals:
    """Totals over some learning texts; every text ends in one end mark."""

    words: int
    distinct_words: int
    once: int
    twice: int
    ends: int

    @property
    def tokens(self) -> int:
        return self.words + self.ends

    @property
    def discount(self) -> float:
        return self.once / (self.once + 2 * self.twice) if self.once else 0.5

    def base(self, count: np.ndarray | int) -> np.ndarray:
        """log10 of the add-one estimate of a token seen `count` times."""
        return np.log10(np.add(count, 1) / (self.tokens + self.distinct_words + (self.ends > 0) + 1))

    def words_given(self, count: np.ndarray, backing: np.ndarray) -> np.ndarray:
        """ln of the probability of each word among all words; what the discounts free follows `backing`."""
        whole = np.where(count > 0, np.log(np.maximum(count - self.discount, 1e-300)), -np.inf)
        free = math.log(self.discount * self.distinct_words + 1)
        return np.logaddexp(whole, free + backing) - math.log(self.words + 1)

    @property
    def goes_on(self) -> float:
        """ln of the probability that a word comes next, and not the end."""
        return math.log((self.words + 1) / (self.tokens + 2))

    @property
    def stops(self) -> float:
        return math.log((self.ends + 1) / (self.tokens + 2))


@dataclass(frozen=True)
class WordModel:
    """Weights of the word arcs, for texts in general and for each kind of text."""

    total: TokenTotals
    kinds: list[TokenTotals]
    spelling: SpellingModel

    @classmethod
    def learn(cls, counted: DataFrame, ends: Sequence[int], vocabulary: PieceVocabulary) -> WordModel:
        def totals(n: Column, name: str) -> Column:
            return F.struct(F.coalesce(F.sum(n), F.lit(0)).alias("words"), F.count_if(n > 0).alias("distinct_words"),
                            F.count_if(n == 1).alias("once"), F.count_if(n == 2).alias("twice")).alias(name)

        own = [F.col("n")[k] for k in range(len(ends))]
        sums = counted.agg(totals(sum(own[1:], own[0]), "all"), *[totals(n, f"kind{k}") for k, n in enumerate(own)]).first()
        total = TokenTotals(**sums["all"].asDict(), ends=sum(ends))
        seen = counted.where(sum(own[1:], own[0]) > 0)
        spelling = SpellingModel.from_counts(vocabulary.pieces(), _piece_counts(seen, vocabulary), total.distinct_words)
        return cls(total, [TokenTotals(**sums[f"kind{k}"].asDict(), ends=n) for k, n in enumerate(ends)], spelling)

    def scores(self, speller: Speller, words: Sequence[bytes], counts: np.ndarray) -> np.ndarray:
        """log10 probability of each word in a text of each kind; `counts` has a column for each kind."""
        general = self.total.words_given(counts.sum(1), speller.scores(words))
        return np.stack([own.words_given(counts[:, k], general) + own.goes_on
                         for k, own in enumerate(self.kinds)], 1) / _LN10

    def ends(self) -> np.ndarray:
        """log10 of the share of each kind of text and of its end mark."""
        shares = np.log([(own.ends + 1) / (self.total.ends + len(self.kinds)) for own in self.kinds])
        return (shares + [own.stops for own in self.kinds]) / _LN10


def _counts(column: pa.Array, kinds: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, kinds)


def _score_words(counted: DataFrame, model: WordModel) -> DataFrame:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(model.spelling)
        for batch in batches:
            counts = _counts(batch["n"], len(model.kinds))
            scores = model.scores(speller, batch["word"].to_pylist(), counts)
            yield pa.record_batch([batch["word"], pa.array(counts.sum(1) > 0), pa.array(model.total.base(counts.sum(1))),
                                   pa.FixedSizeListArray.from_arrays(scores.ravel(), len(model.kinds)).cast(pa.list_(pa.float64()))],
                                  ["word", "known", "base_score", "scores"])

    return counted.mapInArrow(score, "word binary, known boolean, base_score double, scores array<double>")


def lattice_scores(documents: DataFrame, learn: Column, model_file: str, key: str = "doc_id",
                   text: str = "text", kind: str | None = None, most_kinds: int = 16) -> DataFrame:
    """Score every text of `documents` whole, learning from the rows for which `learn` holds.

    `kind` names a column, such as the language, whose values speak differently:
    each of its `most_kinds` most frequent values gets word weights of its own,
    backed by those of all texts. Only learning texts need it. A text's probability is
    summed over all kinds, each weighted by its share of the learning texts.

    Returns per row: the key, n_tokens (words and one end mark), n_known (tokens
    seen in the learning texts), train_tokens, base_score (log10 of an add-one
    word unigram) and score (log10 of the lattice's marginal probability). A
    NULL or blank text is its end mark alone; a NULL `learn` counts as false.
    Rows with one key are summed into one result; other columns are ignored.
    """
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"),
                             (F.col(kind).cast("string") if kind else F.lit("")).alias("value"))
    values = [row.value for row in texts.where("learn and value is not null").groupBy("value").count()
              .orderBy(F.desc("count"), "value").limit(most_kinds - 1).collect()]
    number = F.coalesce(*[F.when(F.col("value") == v, F.lit(k)) for k, v in enumerate(values)], F.lit(len(values)))
    texts = texts.withColumn("kind", F.when(F.col("learn"), number))
    ends = {row.kind: row["count"] for row in texts.where("learn").groupBy("kind").count().collect()}
    kinds = len(values) + 1
    counted = stage(word_counts(texts, kinds), "word-counts")
    model = WordModel.learn(counted, [ends.get(k, 0) for k in range(kinds)], PieceVocabulary(model_file))
    scored = _score_words(counted, model)

    seen = F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b)
    frequent = counted.where((seen >= max(1.0, HEAD_SHARE * model.total.tokens))
                             & (F.length("word") <= _HEAD_WORD_BYTES)).toArrow()
    head = dict(zip(frequent["word"].to_pylist(), range(frequent.num_rows), strict=True))
    counts = _counts(frequent["n"].combine_chunks(), kinds)
    head_base = model.total.base(counts.sum(1))
    head_scores = model.scores(Speller(model.spelling), list(head), counts)
    end_base, end_scores, end_known = float(model.total.base(model.total.ends)), model.ends(), model.total.ends > 0

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with the sums over its frequent words, under a word that cannot
        occur, and one for each of its other distinct words."""
        for batch in batches:
            words, times, lengths, whole, parts = [], [], [], [], []
            for row, line in enumerate(batch["text"].cast(pa.binary())):
                tokens = _tokens(line.as_py())
                at = np.fromiter((head.get(w, -1) for w in tokens), np.int64, len(tokens))
                inner = at[at >= 0]
                rest = Counter(w for w, i in zip(tokens, at.tolist(), strict=True) if i < 0)
                words.append(b" %d" % row)
                words.extend(rest)
                times.append(1)
                times.extend(rest.values())
                lengths.append(len(rest) + 1)
                whole.append((len(tokens) + 1, len(inner) + end_known))
                parts.append((head_base[inner].sum() + end_base, *(head_scores[inner].sum(0) + end_scores)))
            owner = np.repeat(np.arange(len(lengths)), lengths)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            whole, parts = np.array(whole, np.int64).reshape(-1, 2), np.array(parts).reshape(-1, 1 + kinds)
            spread, base = np.zeros((len(owner), 2), np.int64), np.zeros(len(owner))
            spread[first], base[first] = whole, parts[:, 0]
            leads = np.zeros(len(owner) + 1, np.int32)
            leads[first + 1] = kinds
            by_kind = pa.ListArray.from_arrays(pa.array(np.cumsum(leads, dtype=np.int32)), pa.array(parts[:, 1:].ravel()))
            yield pa.record_batch([batch["key"].take(pa.array(owner)), pa.array(words, pa.binary()), pa.array(times, pa.int32()),
                                   *map(pa.array, spread.T), pa.array(base), by_kind],
                                  ["key", "word", "n", "n_tokens", "n_known", "head_base", "head_scores"])

    type_of_key = texts.schema["key"].dataType.simpleString()
    parts = texts.select("key", "text").mapInArrow(
        split, f"key {type_of_key}, word binary, n int, n_tokens long, n_known long, head_base double, head_scores array<double>")
    sums = [F.sum(F.coalesce(F.get("head_scores", F.lit(k)), F.lit(0.0)) + F.coalesce(F.col("n") * F.col("scores")[k], F.lit(0.0)))
            for k in range(kinds)]
    likeliest = F.array_max("by_kind")
    over_kinds = likeliest + F.log10(F.aggregate("by_kind", F.lit(0.0), lambda total, s: total + F.pow(F.lit(10.0), s - likeliest)))
    return (parts.join(scored, "word", "left").groupBy("key")
            .agg(F.sum("n_tokens").alias("n_tokens"),
                 F.sum(F.col("n_known") + F.when(F.col("known"), F.col("n")).otherwise(0)).alias("n_known"),
                 F.lit(model.total.tokens).cast("long").alias("train_tokens"),
                 F.sum(F.col("head_base") + F.coalesce(F.col("n") * F.col("base_score"), F.lit(0.0))).alias("base_score"),
                 F.array(*sums).alias("by_kind"))
            .select(F.col("key").alias(key), "n_tokens", "n_known", "train_tokens", "base_score", over_kinds.alias("score")))
