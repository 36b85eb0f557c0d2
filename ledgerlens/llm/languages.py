"""Language identification that allows for several languages in one text.

Each language has a distribution over hashed letter trigrams, learned from labelled documents. A text is a mixture of
languages: starting from its best single language, the language that raises the likelihood most is added as long as
the gain exceeds a penalty that grows with the text's length, and expectation-maximisation estimates the
proportions, at the end those of all chosen languages together. The largest share is the prediction.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import id_and_text, slices, types

BUCKETS = 1 << 15
UNDETERMINED = "und"
#: Texts are scored together in groups of about this many distinct trigrams, which bounds memory.
GROUP = 200_000


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


class Trigrams:
    """Hashed letter trigrams of a text; everything that is no letter separates words."""

    def __init__(self):
        self.letter = letters()

    def __call__(self, text: str) -> np.ndarray:
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
        points = np.where(self.letter[points], points, np.uint32(32))
        blank = points == 32
        points = points[~(blank & np.concatenate(([False], blank[:-1])))]
        if len(points) < 3:
            return np.zeros(0, dtype=np.int64)
        mixed = points[:-2] * np.uint32(0x9E3779B1) ^ points[1:-1] * np.uint32(0x85EBCA77) ^ points[2:] * np.uint32(0xC2B2AE3D)
        return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)).astype(np.int64)


@dataclass
class Profiles:
    """Trigram probabilities by language: one row for each entry of `languages`."""

    languages: list[str]
    probabilities: np.ndarray


def learn_profiles(labelled: DataFrame, documents_per_language: int = 2000, smoothing: float = 0.05,
                   id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles from labelled documents; rows without text or label are skipped.

    `documents_per_language` bounds the sample: of a language with more documents, that many are expected to be
    chosen, by a hash of the id.
    """
    rows = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.filter("text is not null and lang is not null")
    # one row per language, so it is broadcast and no text is shuffled
    share = rows.groupBy("lang").agg((F.lit(float(documents_per_language)) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(F.broadcast(share), "lang").filter(chance < F.col("share")).select("lang", "text")

    def count(batches):
        trigrams, counts = Trigrams(), {}
        for part in slices(batches):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                total = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                total += np.bincount(trigrams(text), minlength=BUCKETS)
        for lang, total in counts.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(total[found])],
                                             names=["lang", "bucket", "n"])

    table = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = table.column("lang").to_pylist()
    languages = sorted(set(names))
    counts = np.full((len(languages), BUCKETS), smoothing)
    row = {name: i for i, name in enumerate(languages)}
    counts[[row[x] for x in names], table.column("bucket").to_numpy()] += table.column("n").to_numpy()
    return Profiles(languages, counts / counts.sum(axis=1, keepdims=True))


def mixtures(bags: list[tuple[np.ndarray, np.ndarray]], probabilities: np.ndarray, steps: int = 8) -> np.ndarray:
    """Language proportions (texts x languages) for non-empty bags of (trigram, count)."""
    sizes = np.array([len(found) for found, _ in bags])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    owner = np.repeat(np.arange(len(bags)), sizes)
    counts = np.concatenate([n for _, n in bags]).astype(float)
    p = probabilities[:, np.concatenate([found for found, _ in bags])]
    total = np.add.reduceat(counts, starts)
    penalty = 2 * np.log(total + 1)
    best = np.argmax(np.add.reduceat(np.log(p) * counts, starts, axis=1), axis=0)
    shares = np.zeros((len(bags), len(probabilities)))
    shares[np.arange(len(bags)), best] = 1
    density = p[best[owner], np.arange(len(owner))]
    open_ = np.ones(len(bags), dtype=bool)
    for _ in range(len(probabilities) - 1):
        gain = np.add.reduceat(p * (counts / density), starts, axis=1) / total - 1  # slope towards each language
        gain[shares.T > 0] = -1
        candidate = np.argmax(gain, axis=0)
        open_ &= gain[candidate, np.arange(len(bags))] * total > penalty  # else no weight can gain enough
        if not open_.any():
            break
        own = open_[owner]
        text = owner[own]
        first = np.flatnonzero(np.diff(text, prepend=-1))
        docs = text[first]
        old, new, n = density[own], p[candidate[text], np.flatnonzero(own)], counts[own]
        local = np.repeat(np.arange(len(docs)), np.diff(np.append(first, len(text))))
        weight = np.full(len(docs), 0.3)
        for _ in range(steps):
            mixed = old + weight[local] * (new - old)
            weight = weight * np.add.reduceat(n * new / mixed, first) / total[docs]
        mixed = old + weight[local] * (new - old)
        better = np.add.reduceat(n * np.log(mixed / old), first) > penalty[docs]
        open_[docs[~better]] = False
        density[np.flatnonzero(own)[better[local]]] = mixed[better[local]]
        kept = docs[better]
        shares[kept] *= 1 - weight[better, None]
        shares[kept, candidate[kept]] += weight[better]

    # the proportions of all chosen languages are estimated together
    several = np.flatnonzero((shares > 0).sum(axis=1) > 1)
    if len(several):
        own = np.isin(owner, several)
        p, n, local = p[:, own], counts[own], np.searchsorted(several, owner[own])
        first, share = np.flatnonzero(np.diff(local, prepend=-1)), shares[several]
        for _ in range(steps):
            parts = p * share.T[:, local]
            share = np.add.reduceat(parts * (n / parts.sum(axis=0)), first, axis=1).T / total[several, None]
        shares[several] = share
    return shares


def identify(documents: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text",
             carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, text, lang, score (share of that language), languages (all shares, largest first) and
    the columns named in `carry`.

    A text that is null or has no letter, and any text when no language was learned, is `und` with score 0. Repeated rows are
    judged each; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast((profiles.languages, profiles.probabilities))

    def predict(batches):
        languages, probabilities = shared.value
        trigrams = Trigrams()
        for part in slices(batches):
            texts = part.column(1).to_pylist()
            lang, score, detail = [UNDETERMINED] * len(texts), [0.0] * len(texts), [""] * len(texts)
            rows, bags, size = [], [], 0

            def settle():
                for i, share in zip(rows, mixtures(bags, probabilities) if bags else ()):
                    order = np.argsort(-share, kind="stable")
                    lang[i], score[i] = languages[order[0]], float(min(1.0, share[order[0]]))
                    detail[i] = ",".join(f"{languages[k]}:{share[k]:.2f}" for k in order if share[k] > 0)

            for i, text in enumerate(texts):
                grams = trigrams(text or "") if languages else ()
                if len(grams):
                    counts = np.bincount(grams, minlength=BUCKETS)
                    found = np.flatnonzero(counts)
                    rows.append(i)
                    bags.append((found, counts[found]))
                    size += len(found)
                if size > GROUP:
                    settle()
                    rows, bags, size = [], [], 0
            settle()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(detail, pa.string()),
                 *part.columns[2:]], names=["doc_id", "text", "lang", "score", "languages", *carry])

    kept = id_and_text(documents, id_col, text_col, carry)
    id_type = kept.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(predict, f"doc_id {id_type}, text string, lang string, score double, languages string{types(kept, carry)}")
