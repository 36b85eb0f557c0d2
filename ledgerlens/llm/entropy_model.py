"""A hashed maximum-entropy language model: how probable a text is, given the documents that it learned from.

A token's probability has two factors, P(class | context) * P(token | class). A class joins words whose endings have similar
neighbours, so words of one language mostly stay together; the end of a text has a class of its own. The first factor is a softmax over weights of hashed features: the word before, the one before that
(skipping one), and both together. They start from the classes' own frequencies. The second has the token's count as its only feature, for which the relative frequency is the
solution: (c + 1) / (tokens + distinct words of the class + 1), where unseen words count as one word.

Training reads every document once, in rounds. In each, every task takes gradient steps on its own documents from the common
weights; the tasks' changes are averaged, weighted by how often they saw a feature. The number of hash buckets grows with the
square root of the corpus, counts of words with the corpus itself. Counts stay distributed: only the most frequent words are
sent to the tasks, and the others are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import id_and_text, slices
from ledgerlens.sources.workspace import Workspace

END = b""  # no word is empty
CLASSES = 32
ENDINGS = 1024
FREQUENT_WORDS = 1 << 18
WORDS_PER_TASK = 200_000
TOKENS_PER_STEP = 2048
ROUNDS = 3
RATE = 0.4
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def tokens_of(text: str | None) -> list[bytes]:
    """Words between white space with A to Z in lower case, then the end of the text."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def endings(words: bytes) -> np.ndarray:
    """The bucket, from 1 on, of each word's last three bytes. Words are separated by white space."""
    data = np.frombuffer(b"   " + words + b" ", np.uint8).astype(np.int64)
    white = (data == 32) | ((data >= 9) & (data <= 13))
    last = np.flatnonzero(~white[:-1] & white[1:])
    second = np.where(white[last - 1], 0, data[last - 1])
    third = np.where(white[last - 2] | (second == 0), 0, data[last - 2])
    return 1 + (data[last] + (second << 8) + (third << 16)) * 2654435761 % 4294967296 * (ENDINGS - 1) // 4294967296


def count_neighbours(documents: DataFrame) -> np.ndarray:
    """How often a word with one ending stands one or two places before a word with another (endings x endings)."""
    size = ENDINGS * ENDINGS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for part in slices(batches):
            pairs = []
            for text in part.column(1).to_pylist():
                found = endings((text or "").encode("utf-8", "surrogatepass").lower())
                pairs += [found[:-1] * ENDINGS + found[1:], found[:-2] * ENDINGS + found[2:]]
            counts += np.bincount(np.concatenate(pairs), minlength=size)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["pair", "n"])

    tasks = id_and_text(documents).coalesce(max(1, documents.sparkSession.sparkContext.defaultParallelism))
    table = tasks.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size)
    counts[table["pair"].to_numpy()] = table["n"].to_numpy()
    return counts.reshape(ENDINGS, ENDINGS)


def group_endings(neighbours: np.ndarray) -> np.ndarray:
    """The class of each ending: k-means over which endings surround it more often than chance has it. Class 0 is left out."""
    both = np.hstack([neighbours, neighbours.T])
    weight = both.sum(axis=1)
    chance = np.outer(weight, both.sum(axis=0)) / max(1.0, both.sum())
    likeness = np.log1p(both / np.maximum(chance, 1e-9)) * (both > 0)
    points, strength, _ = np.linalg.svd(likeness, full_matrices=False)
    points = points[:, :CLASSES] * strength[:CLASSES]
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    heavy = np.argsort(-weight, kind="stable")
    centres = points[heavy[:1]]
    for _ in range(CLASSES - 2):  # each further centre is the point that its nearest centre fits worst, by weight
        far = (1 - (points @ centres.T).max(axis=1)) * np.sqrt(weight)
        centres = np.vstack([centres, points[far.argmax()]])
    for _ in range(20):
        nearest = (points @ centres.T).argmax(axis=1)
        for i in range(len(centres)):
            total = (points[nearest == i] * np.sqrt(weight[nearest == i])[:, None]).sum(axis=0)
            if total.any():
                centres[i] = total / np.linalg.norm(total)
    classes = 1 + (points @ centres.T).argmax(axis=1)
    classes[0] = 0
    return classes


def count_words(documents: DataFrame) -> DataFrame:
    """word, ending and c, the number of times that all documents hold it; counted within each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            ends = counts.pop(END, 0)
            words = [END, *counts]
            found = np.concatenate([[0], endings(b" ".join(counts))]).astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(found), pa.array([ends, *counts.values()], pa.int64())],
                                              names=["word", "ending", "n"])

        for part in slices(batches):
            for text in part.column(1).to_pylist():
                counts.update(tokens_of(text))
            if len(counts) > WORDS_PER_TASK:
                yield flush()
                counts.clear()
        yield flush()

    partial = id_and_text(documents).mapInArrow(count, "word binary, ending int, n long").filter("n > 0")
    return partial.groupBy("word", "ending").agg(F.sum("n").alias("c"))


@dataclass
class Model:
    """What every task needs: the class of each ending, the frequent words (class, log10(c + 1)), the totals of the classes
    and their share of all tokens, and the weights."""

    class_of: np.ndarray
    words: list[bytes]
    classes: np.ndarray
    gains: np.ndarray
    class_totals: np.ndarray
    prior: np.ndarray
    weights: np.ndarray

    @cached_property
    def place(self) -> dict[bytes, int]:
        return {word: i for i, word in enumerate(self.words)}

    @cached_property
    def hashes(self) -> np.ndarray:
        return np.fromiter(map(crc32, self.words), np.uint64, len(self.words))

    def read(self, texts: list) -> Tokens:
        documents = [tokens_of(text) for text in texts]
        words = [word for tokens in documents for word in tokens]
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        rare = np.flatnonzero(places < 0)
        rare_words = [words[i] for i in rare]
        classes, hashes = self.classes[places], self.hashes[places]
        classes[rare] = self.class_of[endings(b" ".join(rare_words))]
        hashes[rare] = np.fromiter(map(crc32, rare_words), np.uint64, len(rare))
        ends = np.cumsum([len(tokens) for tokens in documents])
        return Tokens(places, classes, self.features(hashes, ends), rare, rare_words, ends)

    def features(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The buckets of each token's three features. Before a text lie ends of texts."""
        end, starts = crc32(END), np.concatenate([[0], ends[:-1]])
        before, skipped = np.full(len(hashes), end, np.uint64), np.full(len(hashes), end, np.uint64)
        before[1:], skipped[2:] = hashes[:-1], hashes[:-2]
        before[starts] = skipped[starts] = end
        skipped[starts[starts + 1 < ends] + 1] = end
        shift = np.uint64(64 - int(len(self.weights) - 1).bit_length())
        a, b, c, d = MULTIPLIERS
        both = ((before + np.uint64(1)) * c) ^ ((skipped + np.uint64(2)) * d)
        return np.stack([((before + np.uint64(3)) * a) >> shift, ((skipped + np.uint64(4)) * b) >> shift, (both * a) >> shift], 1).astype(np.int64)

    def class_chances(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights[features[:, 0]] + self.prior
        for i in range(1, features.shape[1]):
            scores += self.weights[features[:, i]]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


@dataclass
class Tokens:
    """The tokens of some documents: place among the frequent words or -1, class, features; the rare ones; where documents end."""

    places: np.ndarray
    classes: np.ndarray
    features: np.ndarray
    rare: np.ndarray
    rare_words: list[bytes]
    ends: np.ndarray


def steps(tokens: Tokens) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for start in range(0, len(tokens.classes), TOKENS_PER_STEP):
        part = slice(start, start + TOKENS_PER_STEP)
        yield part, tokens.features[part], tokens.classes[part]


def train_round(documents: DataFrame, model: Model) -> np.ndarray:
    """The weights after every task's gradient steps on its documents, averaged by how often each task saw a feature."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = shared.value
        common, local.weights = local.weights, local.weights.copy()
        seen, power = np.zeros(len(common)), np.full(len(common), 1e-6)
        for part in slices(batches):
            for _, features, classes in steps(local.read(part.column(1).to_pylist())):
                errors = local.class_chances(features)
                errors[np.arange(len(classes)), classes] -= 1
                flat = features.ravel()
                order = np.argsort(flat, kind="stable")
                starts = np.flatnonzero(np.diff(flat[order], prepend=-1))
                buckets, gradient = flat[order][starts], np.add.reduceat(errors[order // features.shape[1]], starts)
                seen[buckets] += np.diff(starts, append=len(flat))
                power[buckets] += np.square(gradient).sum(axis=1)
                local.weights[buckets] -= (RATE / np.sqrt(power[buckets]))[:, None] * gradient
        changed = np.flatnonzero(seen)
        change = (local.weights[changed] - common[changed]) * seen[changed, None]
        local.weights = common
        for start in range(0, len(changed), 4096):
            part = slice(start, start + 4096)
            yield pa.RecordBatch.from_arrays([pa.array(changed[part]), pa.array(seen[changed[part]]),
                                              pa.array(list(change[part].astype(np.float32)), pa.list_(pa.float32()))],
                                             names=["bucket", "seen", "change"])

    # one task per core: every task returns as many weights as it changed, however few documents it read
    tasks = id_and_text(documents).coalesce(max(1, spark.sparkContext.defaultParallelism))
    changes = tasks.mapInArrow(learn, "bucket long, seen double, change array<float>")
    parts = [F.sum(F.col("change")[i]).alias(f"c{i}") for i in range(CLASSES)]
    table = changes.groupBy("bucket").agg(F.sum("seen").alias("seen"), *parts).toArrow()
    weights = model.weights.copy()
    if table.num_rows:
        change = np.stack([table[f"c{i}"].to_numpy() for i in range(CLASSES)], 1) / table["seen"].to_numpy()[:, None]
        weights[table["bucket"].to_numpy()] += change.astype(np.float32)
    shared.destroy()
    return weights


@dataclass
class Trained:
    """A trained model with the counts it was made from: all of them as a table, and their sums."""

    model: Model
    counts: DataFrame
    n_tokens: int
    n_words: int


def train(documents: DataFrame, workspace: Workspace | None = None) -> Trained:
    """Learn from all texts of `documents`. A null or empty text is one end; an empty table gives a model without knowledge."""
    ws = workspace or Workspace(documents.sparkSession, purpose="entropy")
    counts = ws.stash(count_words(documents), "counts")
    class_of = group_endings(count_neighbours(documents))
    totals = np.ones(CLASSES)
    n_tokens = n_words = 0
    for row in counts.groupBy("ending").agg(F.sum("c").alias("c"), F.count("*").alias("n")).collect():
        totals[class_of[row.ending]] += row.c + row.n
        n_tokens, n_words = n_tokens + row.c, n_words + row.n
    frequent = counts.orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).toArrow()
    buckets = 1 << max(10, int(4 * n_tokens ** 0.5).bit_length())
    model = Model(class_of, frequent["word"].to_pylist() or [END], class_of[np.array(frequent["ending"].to_pylist() or [0], np.int64)],
                  np.log10(np.array(frequent["c"].to_pylist() or [0]) + 1.0), np.log10(totals),
                  np.log(totals / totals.sum()).astype(np.float32), np.zeros((buckets, CLASSES), np.float32))
    turn = F.pmod(F.xxhash64("text"), F.lit(ROUNDS))
    for i in range(ROUNDS):
        model.weights = train_round(documents.filter(F.coalesce(turn, F.lit(0)) == i), model)
    return Trained(model, counts, n_tokens, n_words)


def score_texts(documents: DataFrame, trained: Trained, workspace: Workspace | None = None, id_col: str = "doc_id") -> DataFrame:
    """Per document: doc_id, n_tokens, n_known (tokens that the training documents hold), `unigram_score`, the log10 probability by
    counts alone, and `score`, that by the model.

    Every text is scored whole; a null or empty one is a single end. Each row is scored by itself, also if its id is missing or
    repeated. An empty table gives an empty result, and only the id and the text are read.
    """
    spark = documents.sparkSession
    ws = workspace or Workspace(spark, purpose="entropy-scores")
    shared = spark.sparkContext.broadcast(trained.model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in slices(batches):
            tokens = model.read(part.column(1).to_pylist())
            chance = np.empty(len(tokens.classes))
            for where, features, classes in steps(tokens):
                chance[where] = model.class_chances(features)[np.arange(len(classes)), classes]
            chance = np.log10(np.maximum(chance, 1e-30)) - model.class_totals[tokens.classes]
            gains = np.where(tokens.places < 0, 0.0, model.gains[tokens.places])
            starts = np.concatenate([[0], tokens.ends[:-1]])
            rare_ends = np.searchsorted(tokens.rare, tokens.ends)
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], rare_ends]), pa.int32()), pa.array(tokens.rare_words, pa.binary()))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(tokens.ends - starts), pa.array(np.add.reduceat(gains, starts)),
                 pa.array(np.add.reduceat(chance, starts)), rare], names=["doc_id", "n_tokens", "gain", "chance", "rare"])

    rows = id_and_text(documents, id_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"doc_id {id_type}, n_tokens long, gain double, chance double, rare array<binary>")
    scored = ws.stash(scored.withColumn("row_id", F.monotonically_increasing_id()), "scored")
    looked_up = (scored.select("row_id", F.explode("rare").alias("word")).groupBy("row_id", "word").agg(F.count("*").alias("times"))
                 .join(trained.counts.select("word", "c"), "word")
                 .groupBy("row_id").agg(F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("rare_gain"), F.sum("times").alias("found")))
    joined = scored.withColumn("n_rare", F.size("rare")).drop("rare").join(looked_up, "row_id", "left")
    gain = F.col("gain") + F.coalesce("rare_gain", F.lit(0.0))
    known = F.col("n_tokens") - F.col("n_rare") + F.coalesce("found", F.lit(0)) if trained.n_tokens else F.lit(0).cast("long")
    return joined.select("doc_id", "n_tokens", known.alias("n_known"),
                         (gain - F.col("n_tokens") * log10(trained.n_tokens + trained.n_words + 1)).alias("unigram_score"),
                         (gain + F.col("chance")).alias("score"))
