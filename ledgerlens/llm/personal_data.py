"""Finds personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and international phone numbers. A linear-chain
conditional random field over word shapes adds others, such as national phone numbers. It is trained from a
small labelled table and decoded by Viterbi, all chains of a batch at once. A chain is a run of neighbouring words
that contain a digit or an @ sign; no other word can be part of these kinds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.tables import id_and_text, slices, types

KINDS = ("email", "ip", "card", "phone")

#: Labelled examples, all made up; [kind ...] marks personal data and everything else is ordinary text.
LABELLED_EXAMPLES = (
    "call [phone (286) 555-5136] today", "phone [phone 286-555-5136] now", "ring [phone 286 555 5136] please",
    "tel [phone 286.555.5136] home", "mobile [phone 0151 23456789] works", "tel [phone 030 1234567] office",
    "fax [phone (030) 1234567] office", "numéro [phone 01 23 45 67 89] merci", "numéro [phone 01.23.45.67.89] merci",
    "teléfono [phone 912 345 678] casa", "call [phone 1-800-555-0199] free", "call [phone +1 (286) 555-5136] today",
    "call [phone +49 30 1234567] today", "write to [email ann.lee@example.com] soon", "[email bob@example.org] wrote",
    "host [ip 10.20.30.40] answered", "ping [ip 192.168.0.1] failed", "card [card 4111 1111 1111 1111] expired",
    "card [card 4111-1111-1111-1111] expired", "card [card 4111111111111111] expired",
    "on 2024-05-17 we met", "on 17.05.2024 we met", "on 5/17/2024 we met", "at 12:30 and 14:45 sharp", "version 1.2.3 and 10.4.12 ship",
    "in 1999 and 2004 too", "about 12 of 30 people", "chapters 1 2 3 4 and 5", "rows 10 20 30 40 50 60 follow", "costs $12.50 or 1,250.00 here",
    "page 123 of 456 ends", "order 1234567 shipped", "order 123456789 shipped", "id 12345678 ok", "the 3rd and 21st day", "a 50% share", "sizes 12x30 fit",
    "hash 24be64439e3e49cf46b2d7c9 done", "item A123 or B-45 sold", "scores 3-2 and 10-7 won", "from 1914-1918 there", "isbn 978-3-16-148410-0 print",
    "@home and @work tags", "follow @someone2 now", "pi is 3.14159 roughly", "zip 12345 or 12345-6789 area", "between 100 200 and 300", "sum 123 456 789 total",
    "numbers 12 345 678 people", "room 101", "1. first 2. second", "x1 y2 z3", "5 000 000 units", "10 000 units", "2024 01 05 log", "12:30:45.123 error", "0.5 0.25 0.125",
    "mobile [phone 0301 12345] works", "tel [phone 02041 56789] home", "mobile [phone 0151-23456789] works", "tel [phone 040/1234567] office",
    "fax [phone (04123) 56789] office", "tel [phone (030) 12345678] home", "numéro [phone 06-12-34-56-78] merci", "call [phone 07700 900123] today",
    "order 234567 shipped", "part 0042 sold", "id 0012345 ok", "code 004512 entered", "at 00:15 and 08:05 sharp", "on 05.01.2024 we met", "on 01/05/2024 we met",
    "(1998) 250 copies", "(2019) 123456 copies", "see (12) and (345) there", "invoice 2024 123456 paid", "in 1850 1234567 people", "rows 0001 0002 0003 follow",
    "rate 0.05 of 1500", "lines 10-15 and 100-250", "from 2019-2024 there", "about 1,234,567 people", "key 12345678901234 set", "point 51.5074 0.1278 there",
    "a 1234-5678 b", "level 07 of 12", "file 0007.txt opened", "in 05 1234 cases", "1500 234567 total", "19 1234567 total", "build 20240105 done", "1/2 and 3/4 cups",
    "llame al [phone 612 345 678] hoy", "móvil [phone 699 123 456] casa",
    "on 2024-05-17 [phone 0301 12345] rang", "then [phone 0301 12345] 2024-05-17 again", "on 2024-05-17 [phone (286) 555-5136] rang", "then [phone (286) 555-5136] 2024-05-17 again",
    "rows 10000 20000 follow", "steps 200 3000 40000 long", "pairs 54321 98765 match",
)

RUN = re.compile("[0-9]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile("[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A word with a digit or @ and those that follow it directly.
CHAIN = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*(?:\s[^\s0-9@]*[0-9@]\S*)*")


def luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return sum(values[::2] + [(2 * v) // 10 + (2 * v) % 10 for v in values[1::2]]) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def at_digits(pattern: re.Pattern, text: str, runs: list[int]) -> list[re.Match]:
    """Leftmost non-overlapping matches of a pattern that can only start where digits start."""
    found, end = [], 0
    for start in runs:
        if start >= end and (match := pattern.match(text, start)):
            found.append(match)
            end = match.end()
    return found


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the fixed patterns, by start and then in the order of KINDS."""
    spans = [("email", *span) for span in emails(text)] if "@" in text else []
    runs = [m.start() for m in RUN.finditer(text)]
    if runs:
        for match in at_digits(IP, text, runs):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
                spans.append(("ip", *match.span()))
        for match in at_digits(CARD, text, runs):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *match.span()))
        if "+" in text:
            for match in PHONE.finditer(text):
                if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                    spans.append(("phone", *match.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def shape(word: str) -> tuple[str, str]:
    """The exact and the coarse shape of a word: letter runs become one letter, and other characters stay. Digit runs become
    their length, or else the class of their length, with a mark if the first of several digits is 0."""
    word = re.sub("[^\\W\\d_]+", "a", word)
    return RUN.sub(lambda m: f"<{len(m[0])}>", word), RUN.sub(lambda m: ("0" if m[0][0] == "0" and len(m[0]) > 1 else "") + length_class(len(m[0])), word)


def length_class(n: int) -> str:
    """One or two digits, and groups of about the length of an area code, a local number, a whole number or more."""
    return str(n) if n < 3 else "area" if n < 6 else "local" if n < 9 else "whole" if n < 13 else "long"


def cut_words(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Words of a stretch without the punctuation that closes or surrounds them."""
    words = []
    for match in re.finditer(r"\S+", text[start:end]):
        word = match[0].rstrip(".,;:!?*#$%&|\"'") or match[0]
        words.append((start + match.start(), start + match.start() + len(word)))
    return words


@dataclass
class ChainModel:
    """Weights of the field: one row per feature, one column per label; label 0 is ordinary text."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    labels = (None, *((kind, first) for kind in KINDS for first in (True, False)))

    @staticmethod
    def describe(shapes: list[tuple[str, str]], exact: bool = True) -> list[list[str]]:
        """The features of each word: its shapes, alone and with those of the words beside it, and one that all words have."""
        out: list[list[str]] = [["any"] for _ in shapes]
        for kind, level in enumerate(("exact", "coarse")):
            if exact or level == "coarse":
                around = ["^", *(s[kind] for s in shapes), "$"]
                for names, before, x, after in zip(out, around, around[1:], around[2:]):
                    names += [f"{level} {x}", f"{level} {before}~{x}", f"{level} {x}~{after}"]
        return out

    def emissions(self, shapes: list[tuple[str, str]]) -> np.ndarray:
        scores = np.zeros((len(shapes), len(self.labels)))
        for row, names in zip(scores, self.describe(shapes)):
            for name in names:
                if (k := self.features.get(name)) is not None:
                    row += self.weights[k]
        return scores

    def decode(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """The best label sequence of each chain; step t handles all chains longer than t at once."""
        order = sorted(range(len(chains)), key=lambda i: -len(chains[i]))
        lengths = np.array([len(chains[i]) for i in order])
        best = np.stack([chains[i][0] for i in order])
        back = []
        for t in range(1, lengths[0]):
            n = int((lengths > t).sum())
            options = best[:n, :, None] + self.transitions
            back.append(options.argmax(axis=1))
            best[:n] = options.max(axis=1) + np.stack([chains[i][t] for i in order[:n]])
        out: list = [None] * len(chains)
        for row, i in enumerate(order):
            path = [int(best[row].argmax())]
            for t in range(lengths[row] - 2, -1, -1):
                path.append(int(back[t][row][path[-1]]))
            out[i] = np.array(path[::-1])
        return out


def read_example(example: str) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans, position = "", [], 0
    for match in re.finditer(r"\[(\w+) ([^\]]+)\]", example):
        text += example[position: match.start()]
        spans.append((match[1], len(text), len(text) + len(match[2])))
        text += match[2]
        position = match.end()
    return text + example[position:], spans


def train(examples=LABELLED_EXAMPLES, rounds: int = 150, rate: float = 0.3, decay: float = 0.0002) -> ChainModel:
    """Maximum likelihood with weight decay by gradient ascent; the gradient comes from forward and backward sums.

    Each weight's steps shrink with its past slopes, as features that all words have would otherwise overshoot.
    """
    model, chains = ChainModel({}, np.zeros((0, 0)), np.zeros((9, 9))), []
    for example in examples:
        text, spans = read_example(example)
        for match in CHAIN.finditer(text):
            words = cut_words(text, *match.span())
            gold = [next((ChainModel.labels.index((k, start == s)) for k, s, e in spans if s <= start < e), 0) for start, _ in words]
            for exact in (True, False):  # once without exact shapes, as in a text whose shapes are new
                names = ChainModel.describe([shape(text[s:e]) for s, e in words], exact)
                chains.append(([[model.features.setdefault(x, len(model.features)) for x in row] for row in names], gold))
    n = len(ChainModel.labels)
    model.weights = np.zeros((len(model.features), n))
    steep, steep_between = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    for _ in range(rounds):
        slope, between = -decay * len(chains) * model.weights, -decay * len(chains) * model.transitions
        for rows, gold in chains:
            emit = np.array([model.weights[row].sum(axis=0) for row in rows])
            ahead, behind = [emit[0]], [np.zeros(n)]
            for e in emit[1:]:
                ahead.append(e + np.logaddexp.reduce(ahead[-1][:, None] + model.transitions, axis=0))
            for e in emit[:0:-1]:
                behind.append(np.logaddexp.reduce(model.transitions + e + behind[-1], axis=1))
            behind = behind[::-1]
            total = np.logaddexp.reduce(ahead[-1])
            for t, row in enumerate(rows):
                expected = -np.exp(ahead[t] + behind[t] - total)
                expected[gold[t]] += 1
                for k in row:
                    slope[k] += expected
                if t:
                    between -= np.exp(ahead[t - 1][:, None] + model.transitions + emit[t] + behind[t] - total)
                    between[gold[t - 1], gold[t]] += 1
        steep += slope ** 2
        steep_between += between ** 2
        model.weights += rate * slope / np.sqrt(steep)
        model.transitions += rate * between / np.sqrt(steep_between)
    return model


def chain_spans(texts: list[str], model: ChainModel) -> list[list[tuple[str, int, int]]]:
    """What the field labels in each text; a card must also pass the checks of its pattern."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    where, scores, known = [], [], {}
    for i, text in enumerate(texts):
        for match in CHAIN.finditer(text):
            words = cut_words(text, *match.span())
            shapes = tuple(shape(text[s:e]) for s, e in words)
            emit = known.get(shapes)
            if emit is None:
                emit = model.emissions(list(shapes))
                if len(shapes) < 8 and len(known) < 50_000:
                    known[shapes] = emit
            where.append((i, words))
            scores.append(emit)
    for (i, words), path in zip(where, model.decode(scores) if scores else ()):
        spans: list[list] = []
        for (start, end), label in zip(words, path):
            if label:
                kind, first = model.labels[label]
                if first or not spans or spans[-1][0] != kind or spans[-1][3] != start:
                    spans.append([kind, start, end, 0])
                spans[-1][2:] = [end, end + 1]
        for kind, start, end, _ in spans:
            digits = re.sub("[^0-9]", "", texts[i][start:end])
            if kind != "card" or 12 <= len(digits) <= 19 and luhn(digits):
                found[i].append((kind, start, end))
    return found


def hide(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with a letter for each character of the spans, so that no chain runs through them."""
    parts, position = [], 0
    for _, start, end in spans:
        start = max(start, position)
        parts += [text[position:start], "x" * (end - start)]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def all_spans(texts: list[str], model: ChainModel) -> list[list[tuple[str, int, int, bool]]]:
    """Pattern spans (marked True) and those spans that the field finds in the text between them."""
    out, found = [], [pattern_spans(t) for t in texts]
    for base, more in zip(found, chain_spans([hide(t, s) if s else t for t, s in zip(texts, found)], model)):
        new = [m for m in more if all(m[2] <= s or e <= m[1] for _, s, e in base)]
        out.append(sorted([(*s, True) for s in base] + [(*s, False) for s in new], key=lambda s: (s[1], KINDS.index(s[0]))))
    return out


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])


def find_personal_data(documents: DataFrame, model: ChainModel | None = None, id_col: str = "doc_id",
                       text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, spans (kind, start, end, by_pattern; in code points), the `redacted` text and the columns
    named in `carry`.

    In the redacted text each span is replaced by its kind, as in <EMAIL>; of overlapping spans the first counts. A null
    text has no spans and stays null.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model or train())

    def find(batches):
        for rows in slices(batches):
            texts = rows.column(1).to_pylist()
            spans = all_spans([t or "" for t in texts], shared.value)
            redacted = [redact(t, s) if s else t for t, s in zip(texts, spans)]
            listed = [[dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in x] for x in spans]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(listed, pa.list_(SPAN)), pa.array(redacted, pa.string()),
                                              *rows.columns[2:]], names=["doc_id", "spans", "redacted", *carry])

    kept = id_and_text(documents, id_col, text_col, carry)
    return kept.mapInArrow(find, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, "
                           "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>, redacted string" + types(kept, carry))


def redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
