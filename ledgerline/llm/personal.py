"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the usual spellings. A semi-Markov conditional random field adds
what they miss, such as `name [at] example [dot] com` or a phone number without its
country. It scores whole spans, by digit groups, separators, checksums and what they
touch, and picks the most probable set of spans that don't overlap. Spans have a
bounded number of tokens, so the choice takes time linear in the text.

The field learns from the corpus itself: from passages that the patterns mark, from
the same passages with the data spelled another way, and from passages with numbers
that are not personal.
"""

from __future__ import annotations

import heapq
import math
import random
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: The longest span that the field considers, in tokens.
LONGEST = 16
_MARGIN = 40
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANCHOR = re.compile(r"[0-9@]+|[\[({] ?[aA][tT] ?[\])}]")
_TOKEN = re.compile(r"[^\W0-9_]+|[0-9]+|[^\s\w]|_")
_JOINTS = frozenset("+().-/:[]_,")


class Span(NamedTuple):
    start: int
    end: int
    kind: int


def passes_checksum(digits: str) -> bool:
    """The Luhn test of card numbers: every second digit from the right is doubled."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and passes_checksum(digits)


def pattern_spans(text: str) -> list[Span]:
    """What the strict patterns find, by start and kind; spans of one kind don't overlap."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append(Span(start, free, 0))
        at = text.find("@", max(at + 1, free))
    found += [Span(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [Span(*m.span(), 2) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [Span(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, s.kind))


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and at-signs, outside which nothing personal can be found."""
    start = end = None
    for anchor in _ANCHOR.finditer(text):
        if end is not None and anchor.start() - end > 2 * _MARGIN:
            yield max(0, start - _MARGIN), end + _MARGIN
            start = None
        start = anchor.start() if start is None else start
        end = anchor.end()
    if end is not None:
        yield max(0, start - _MARGIN), end + _MARGIN


class Candidate(NamedTuple):
    """A span between two token numbers, and its features."""

    first: int
    last: int
    start: int
    end: int
    features: list[str]


def _touching(tokens: list[re.Match], first: int, last: int) -> list[str]:
    """What stands right before and after the tokens, without a space."""
    left = tokens[first - 1][0] if first and tokens[first - 1].end() == tokens[first].start() else ""
    right = tokens[last + 1][0] if last + 1 < len(tokens) and tokens[last].end() == tokens[last + 1].start() else ""
    kinds = ["none" if not t else "word" if t.isalpha() else "number" if t.isdigit() else t if t in ".-@+/:=_" else "mark" for t in (left, right)]
    return [f"left {kinds[0]}", f"right {kinds[1]}"]


def _number_features(text: str, tokens: list[re.Match], first: int, last: int) -> list[str] | None:
    span = text[tokens[first].start() : tokens[last].end()]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    if not 4 <= len(digits) <= 24:
        return None
    joints = sorted(set(re.findall("[^0-9]+", span)))
    shape = "-".join(str(len(g)) for g in groups)
    card = 14 <= len(digits) <= 19 and passes_checksum(digits)
    octets = len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)
    out = ["number", f"digits {len(digits)}", f"groups {min(len(groups), 6)}", f"shape {shape}", f"card {card}",
           f"octets {octets} {len(joints) == 1}", f"balanced {span.count('(') == span.count(')')}", f"begins {span[0] if span[0] in '+(0' else ''}",
           f"joints {min(len(joints), 4)}", f"length {10 <= len(digits) <= 15}", *_touching(tokens, first, last)]
    return out + [f"joint {j if len(j) < 4 else 'long'}" for j in joints] + ["lines"] * ("\n" in span)


def _address_features(text: str, tokens: list[re.Match], first: int, sign: tuple[int, int], last: int) -> list[str]:
    span = text[tokens[first].start() : tokens[last].end()]
    after = [t[0].lower() for t in tokens[sign[1] + 1 : last + 1]]
    dots = after.count(".") + after.count("dot")
    gaps = sum(a.end() < b.start() for a, b in zip(tokens[first:last], tokens[first + 1 : last + 1], strict=True))
    return ["address", f"sign {sign[0] == sign[1]}", f"dots {min(dots, 3)}", f"gaps {min(gaps, 5)}", f"ending {tokens[last][0].isalpha()}",
            f"tail {min(len(tokens[last][0]), 5)}", f"name {min(sign[0] - first, 4)}", *_touching(tokens, first, last)] + ["lines"] * ("\n" in span)


def _numbers(text: str, tokens: list[re.Match]) -> Iterator[Candidate]:
    words = [t[0] for t in tokens]
    for first, word in enumerate(words):
        if not (word.isdigit() or word in "+("):
            continue
        for last in range(first, min(first + LONGEST, len(words))):
            if not (words[last].isdigit() or words[last] in _JOINTS) or (last > first and tokens[last].start() - tokens[last - 1].end() > 3):
                break
            features = _number_features(text, tokens, first, last) if words[last].isdigit() else None
            if features:
                yield Candidate(first, last, tokens[first].start(), tokens[last].end(), features)


def _addresses(text: str, tokens: list[re.Match]) -> Iterator[Candidate]:
    """Spans around `@` or a bracketed `at`; a space may stand only beside a bracket or the sign."""
    words = [t[0] for t in tokens]

    def parted(left: int) -> bool:
        beside = words[left] in "[](){}@" or words[left + 1] in "[](){}@"
        return tokens[left].end() < tokens[left + 1].start() and not beside

    for at, word in enumerate(words):
        if word == "@":
            sign = at, at
        elif word.lower() == "at" and 0 < at < len(words) - 1 and words[at - 1] in "[({" and words[at + 1] in "])}":
            sign = at - 1, at + 1
        else:
            continue
        begin = sign[0]
        while begin > max(0, sign[0] - 6) and (words[begin - 1].isalnum() or words[begin - 1] in "._%+-") and not parted(begin - 1):
            begin -= 1
        for first in range(begin, sign[0]):
            last, dots = sign[1] + 1, 0
            while last < min(len(words), first + LONGEST) and (words[last].isalnum() or words[last] in ".-[](){}") and not parted(last - 1):
                if words[last].isalnum() and dots and words[last].lower() != "dot":
                    yield Candidate(first, last, tokens[first].start(), tokens[last].end(),
                                    _address_features(text, tokens, first, sign, last))
                dots += words[last] == "." or words[last].lower() == "dot"
                last += 1


def candidates(text: str) -> tuple[int, Iterator[Candidate]]:
    """The number of tokens of a passage, and all spans that may be personal, by their first token."""
    tokens = list(_TOKEN.finditer(text))
    return len(tokens), heapq.merge(_numbers(text, tokens), _addresses(text, tokens), key=lambda c: c.first)


class Taken:
    """Stretches of a text that spans cover."""

    def __init__(self, spans: Iterable[Span]) -> None:
        self._starts: list[int] = []
        self._ends: list[int] = []
        for span in sorted(spans):
            if self._ends and span.start <= self._ends[-1]:
                self._ends[-1] = max(self._ends[-1], span.end)
            else:
                self._starts.append(span.start)
                self._ends.append(span.end)

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self._starts, end)
        return before > 0 and self._ends[before - 1] > start


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


class SpanField:
    """Weights of the features for each kind of span; text outside spans scores zero."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self._weights = weights

    def _score(self, span: Candidate) -> list[float]:
        return sum((self._weights[f] for f in span.features if f in self._weights), np.zeros(len(KINDS))).tolist()

    def decode(self, text: str, taken: Taken | None = None, offset: int = 0) -> list[Span]:
        """The best set of spans that overlap neither each other nor what is `taken`.

        `text` starts at the character `offset` of the whole text, to which `taken` and the spans refer.
        """
        count, spans = candidates(text)
        best, back, reached = [0.0] * (count + 1), [None] * (count + 1), 0
        for span in spans:
            start, end = span.start + offset, span.end + offset
            if taken and taken.overlaps(start, end):
                continue
            while reached < span.first:
                reached += 1
                if best[reached] <= best[reached - 1]:
                    best[reached], back[reached] = best[reached - 1], None
            scores = self._score(span)
            kind = max(range(len(KINDS)), key=scores.__getitem__)
            score = best[span.first] + scores[kind]
            if scores[kind] > 0 and score > best[span.last + 1]:
                best[span.last + 1], back[span.last + 1] = score, (span.first, Span(start, end, kind))
        for position in range(reached + 1, count + 1):
            if best[position] <= best[position - 1]:
                best[position], back[position] = best[position - 1], None
        out, position = [], count
        while position:
            if back[position]:
                position, span = back[position]
                out.append(span)
            else:
                position -= 1
        return out[::-1]

    def _expected(self, count: int, spans: list[Candidate]) -> np.ndarray:
        """Probability of every span and kind, summed over all ways to mark the passage."""
        scores = [self._score(s) for s in spans]
        ahead, behind = [0.0] * (count + 1), [0.0] * (count + 1)
        ending: list[list[int]] = [[] for _ in range(count)]
        starting: list[list[int]] = [[] for _ in range(count)]
        for k, span in enumerate(spans):
            ending[span.last].append(k)
            starting[span.first].append(k)
        for i in range(count):
            ahead[i + 1] = _log_sum([ahead[i], *[ahead[spans[k].first] + s for k in ending[i] for s in scores[k]]])
        for i in range(count - 1, -1, -1):
            behind[i] = _log_sum([behind[i + 1], *[behind[spans[k].last + 1] + s for k in starting[i] for s in scores[k]]])
        return np.array([[math.exp(ahead[a.first] + s + behind[a.last + 1] - ahead[count]) for s in own]
                         for a, own in zip(spans, scores, strict=True)])

    @classmethod
    def fit(cls, examples: Iterable[tuple[str, list[Span]]], passes: int = 4, rate: float = 0.5, decay: float = 1e-4) -> SpanField:
        """Raise the probability of the marked spans, one passage after the other, with a step size for each weight."""
        ready = []
        for text, marked in examples:
            count, found = candidates(text)
            spans = list(found)
            wanted = np.zeros((len(spans), len(KINDS)))
            places = {(s.start, s.end): k for k, s in enumerate(spans)}
            for span in marked:
                if (span.start, span.end) in places:
                    wanted[places[span.start, span.end], span.kind] = 1
            if spans:
                ready.append((count, spans, wanted))
        weights: dict[str, np.ndarray] = {}
        squares: dict[str, np.ndarray] = {}
        field, order = cls(weights), random.Random(1)
        for _ in range(passes):
            order.shuffle(ready)
            for count, spans, wanted in ready:
                steps: dict[str, np.ndarray] = {}
                for span, step in zip(spans, wanted - field._expected(count, spans), strict=True):
                    if np.abs(step).max() > 1e-3:
                        for feature in span.features:
                            steps[feature] = steps.get(feature, 0) + step
                for feature, step in steps.items():
                    weight = weights.setdefault(feature, np.zeros(len(KINDS)))
                    step = step - decay * weight
                    squares[feature] = squares.get(feature, 1e-6) + step * step
                    weight += rate * step / np.sqrt(squares[feature])
        return field


def _respelled(kind: int, text: str, pick: random.Random) -> str:
    """Personal data as people write it to escape simple patterns."""
    digits = _digits(text)
    if kind == 0:
        name, _, domain = text.partition("@")
        dot = pick.choice([".", ".", "[dot]", " [dot] ", "(dot)", " (dot) "])
        return name + pick.choice(["[at]", " [at] ", "(at)", " (at) ", " @ "]) + domain.replace(".", dot)
    if kind == 1:
        return text.replace(".", pick.choice(["[.]", "(.)", " . "]))
    if kind == 2:
        return pick.choice([".", "  ", " - ", "/", "_"]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    country, area, middle, last = digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:]
    return pick.choice(["({1}) {2}-{3}", "{1}-{2}-{3}", "{1}.{2}.{3}", "{1} {2} {3}", "{0} ({1}) {2}-{3}", "{0}-{1}-{2}-{3}",
                        "00{0} {1} {2} {3}", "({1}) {2} {3}", "+{0}/{1}/{2}{3}"]).format(country or "1", area, middle, last)


def _impersonal(pick: random.Random) -> str:
    """A number of the kinds that texts are full of."""
    def number(length: int) -> str:
        return "".join(pick.choices("0123456789", k=length))

    date = f"{pick.randint(1900, 2099)}-{pick.randint(1, 12):02}-{pick.randint(1, 28):02}"
    clock = f"{pick.randint(0, 23):02}:{pick.randint(0, 59):02}:{pick.randint(0, 59):02}"
    long = number(16)
    while passes_checksum(long):
        long = number(16)
    return pick.choice([
        date, f"{date} {clock}", f"{date}T{clock}.{number(3)}", date.replace("-", "/"), date.replace("-", "."), clock, number(pick.randint(4, 24)),
        long, " ".join(long[i : i + 4] for i in range(0, 16, 4)), f"{number(pick.randint(1, 6))}.{number(pick.randint(2, 12))}",
        ",".join(number(3) for _ in range(pick.randint(2, 5))), ", ".join(number(pick.randint(1, 4)) for _ in range(pick.randint(2, 7))),
        " ".join(number(pick.randint(1, 4)) for _ in range(pick.randint(3, 8))), f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}",
        f"{pick.randint(1, 20)}.{pick.randint(0, 20)}.{pick.randint(0, 99)}", f"{pick.randint(1900, 1999)}-{pick.randint(2000, 2099)}",
        f"{number(3)}.{pick.randint(256, 999)}.{number(2)}.{number(1)}", f"({pick.randint(1900, 2099)}) {number(2)}, {number(3)}-{number(3)}"])


def training_passages(marked: Iterable[tuple[str, list[Span]]], seed: int = 1) -> Iterator[tuple[str, list[Span]]]:
    """The given passages, and copies with their personal data respelled or replaced by other numbers."""
    pick = random.Random(seed)
    for text, spans in marked:
        yield text, spans
        if spans:
            for _ in range(2):
                yield _rewritten(text, spans, lambda kind, old: (_respelled(kind, old, pick), True))
        yield _rewritten(text, spans or [Span(len(text), len(text), 0)], lambda kind, old: (_impersonal(pick), False))


def _rewritten(text: str, spans: list[Span], write) -> tuple[str, list[Span]]:
    out, kept, end = "", [], 0
    for span in spans:
        new, personal = write(span.kind, text[span.start : span.end])
        out += text[end : span.start]
        if personal:
            kept.append(Span(len(out), len(out) + len(new), span.kind))
        out, end = out + new, span.end
    return out + text[end:], kept


def _apart(spans: list[Span]) -> list[Span]:
    """The spans without those that overlap an earlier one."""
    out: list[Span] = []
    for span in spans:
        if not out or span.start >= out[-1].end:
            out.append(span)
    return out


def learn_spans(documents: DataFrame, text: str = "text", examples: int = 300, longest: int = 300) -> SpanField:
    """Fit the field on passages of up to `longest` characters from all texts.

    For each kind, and for passages without personal data, those with the `examples`
    smallest checksums are taken, so the sample is bounded and repeatable.
    """

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest: list[dict[int, str]] = [{} for _ in range(len(KINDS) + 1)]
        for batch in batches:
            for whole in batch["text"].to_pylist():
                for start, end in passages(whole or ""):
                    if end - start > longest + 2 * _MARGIN:
                        continue
                    passage = whole[start:end]
                    checksum = zlib.crc32(passage.encode())
                    for kind in {s.kind for s in pattern_spans(passage)} or {len(KINDS)}:
                        smallest[kind][checksum] = passage
                        if len(smallest[kind]) > 2 * examples:
                            smallest[kind] = {c: smallest[kind][c] for c in heapq.nsmallest(examples, smallest[kind])}
        rows = [(kind, c, found[c]) for kind, found in enumerate(smallest) for c in heapq.nsmallest(examples, found)]
        yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()),
                               pa.array([r[2] for r in rows], pa.string())], ["kind", "checksum", "passage"])

    found = documents.select(F.col(text).alias("text")).mapInArrow(sample, "kind int, checksum long, passage string").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy("checksum", "passage"))
    rows = found.withColumn("place", place).where(F.col("place") <= examples).select("passage").distinct().collect()
    marked = [(r.passage, _apart(pattern_spans(r.passage))) for r in sorted(rows)]
    return SpanField.fit(training_passages(marked))


SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def find_personal_data(documents: DataFrame, field: SpanField, text: str = "text") -> DataFrame:
    """The rows with `personal`, the spans of personal data in their text.

    Spans count characters, with the end excluded, and come in the order of start and
    kind. `by_pattern` tells those that the strict patterns find, which may overlap if
    their kinds differ; the field's own spans overlap nothing. A NULL text has none. A
    column of the name `personal` is replaced.
    """

    def find(texts: pd.Series) -> pd.Series:
        out = []
        for whole in texts:
            strict = pattern_spans(whole) if whole else []
            found, taken = [(s, True) for s in strict], Taken(strict)
            for start, end in passages(whole or ""):
                found += [(s, False) for s in field.decode(whole[start:end], taken, start)]
            found.sort(key=lambda f: (f[0].start, f[0].kind))
            out.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "by_pattern": known} for s, known in found])
        return pd.Series(out, dtype=object)

    return documents.withColumn("personal", F.pandas_udf(find, SPANS)(text))


def span_list(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))
