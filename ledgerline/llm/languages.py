"""Language of texts that may mix several, by expectation-maximisation.

Each language has a distribution over letter trigrams, counted in the learning
texts. A text is a mixture: each of its trigrams comes from one of the languages,
in unknown proportions. Expectation-maximisation finds the proportions, and a
penalised likelihood decides how many languages the text is said to hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_ASCII_LETTER = re.compile(rb"[A-Za-z]")
_BINS = 1 << 16
_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[0x61:0x7B] = _LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x80:] = np.arange(0x80, 0x100)


def trigrams(text: bytes) -> np.ndarray:
    """Bins of all runs of three bytes, with A-Z lower-cased and any run of other ASCII as one space."""
    letters = _LETTER[np.frombuffer(b" %b " % text, np.uint8)]
    gap = letters == 0x20
    letters = letters[~(gap & np.concatenate([[False], gap[:-1]]))].astype(np.uint32)
    if len(letters) < 3:
        return np.empty(0, np.uint32)
    code = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(0x9E3779B1)
    return code >> np.uint32(16)


def has_letter(text: bytes) -> bool:
    if _ASCII_LETTER.search(text):
        return True
    return not text.isascii() and any(c.isalpha() for c in text.decode("utf-8", "replace"))


@dataclass(frozen=True)
class Mixture:
    """What a text was found to hold: the shares of all languages, how many count, and how well they fit."""

    shares: np.ndarray
    held: np.ndarray
    gain: float


class LanguageModel:
    """Trigram distributions of the learned languages."""

    def __init__(self, languages: list[str], counts: np.ndarray, pseudo_count: float = 0.5) -> None:
        self.languages = languages
        smoothed = counts + pseudo_count
        self._share = (smoothed / smoothed.sum(0)).astype(np.float64)

    @classmethod
    def learn(cls, documents: DataFrame, learn: Column, text: str = "text", lang: str = "lang") -> LanguageModel:
        """Count the trigrams of every row for which `learn` holds and `lang` is not NULL."""

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[str, np.ndarray] = {}
            for batch in batches:
                for line, spoken in zip(batch["text"].cast(pa.binary()), batch["lang"].to_pylist(), strict=True):
                    total = found.setdefault(spoken, np.zeros(_BINS, np.int64))
                    grams = trigrams(line.as_py())
                    total += np.bincount(grams, minlength=_BINS)
            for spoken, total in found.items():
                used = np.flatnonzero(total)
                yield pa.record_batch([pa.array([spoken] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                                      ["lang", "gram", "n"])

        rows = (documents.where(learn & F.col(text).isNotNull() & F.col(lang).isNotNull())
                .select(F.col(text).alias("text"), F.col(lang).alias("lang"))
                .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
        languages = sorted(set(rows["lang"].to_pylist()))
        counts = np.zeros((_BINS, len(languages)))
        column = np.array([languages.index(v) for v in rows["lang"].to_pylist()], int)
        counts[rows["gram"].to_numpy(), column] = rows["n"].to_numpy()
        return cls(languages, counts)

    @staticmethod
    def _fit(likelihood: np.ndarray, times: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
        """Shares of the columns of `likelihood` and the log likelihood that they give."""
        shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
        for _ in range(rounds):
            weight = likelihood * shares
            shares = (times / weight.sum(1)) @ weight / times.sum()
        return shares, float(times @ np.log(likelihood @ shares))

    def mixture(self, text: bytes, penalty: float = 3.0, rounds: int = 12) -> Mixture | None:
        """The languages of a text; None if it holds no trigram or no language was learned.

        Languages are added from the largest share down, as long as each raises
        the log likelihood by more than `penalty` times the log of the text's
        number of trigrams.
        """
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return None
        kinds, times = np.unique(grams, return_counts=True)
        likelihood = self._share[kinds]
        shares, _ = self._fit(likelihood, times, rounds)
        order = np.argsort(-shares, kind="stable")
        held, best = order[:1], float(times @ np.log(likelihood[:, order[0]]))
        cost = penalty * np.log(len(grams) + 1)
        for k in range(2, len(order) + 1):
            if shares[order[k - 1]] * len(grams) < cost / 8:
                break
            _, now = self._fit(likelihood[:, order[:k]], times, rounds)
            if now - best <= cost:
                break
            held, best = order[:k], now
        return Mixture(shares, held, best / len(grams) + np.log(_BINS))


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred`, `score`, `languages` and `fits` to every row.

    lang_pred is the language with the largest share and score that share;
    `languages` lists all that the text holds, largest first. A NULL text and one
    without a letter get `und`, 0 and an empty list. `fits` tells whether the
    languages explain the text better than evenly spread trigrams would. Columns of
    these names are replaced, and rows with one key are judged each by its own text.
    """
    spare = "_language"

    @F.pandas_udf("lang_pred string, score double, languages array<string>, fits boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = []
        for line in texts:
            line = b"" if line is None else bytes(line)
            found = model.mixture(line) if has_letter(line) else None
            if found is None:
                out.append((UNKNOWN, 0.0, [], False))
            else:
                out.append((model.languages[found.held[0]], min(1.0, float(found.shares[found.held[0]])),
                            [model.languages[k] for k in found.held], found.gain > 0))
        return pd.DataFrame(out, columns=["lang_pred", "score", "languages", "fits"])

    added = ("lang_pred", "score", "languages", "fits")
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in added]
    return documents.withColumn(spare, judge(F.col(text).cast("binary"))).select(*kept, f"{spare}.*")
