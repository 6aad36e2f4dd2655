"""A class-based bigram language model: train on a corpus, then score whole texts.

Tokens are lower-cased (A-Z) words and one end per text.  The probability of a token is

    P(class | class of the token before) * P(token | class).

Brown classes raise the likelihood of the corpus under this model.  They come about in two steps.  First,
exchange clustering on the driver sorts the most frequent words, and groups of all others by their ending,
into classes; this needs no more than ``UNITS`` squared bigram counts.  Then *every* word of the corpus
chooses its class: Spark counts after which classes each word occurs, and round by round each word goes to
the class that fits these counts best, until the likelihood rises no more.  The driver only ever sees the
class-by-class table.

As the token before, a word counts with the class that the first step gave it or its ending.  All unseen
words together are one more token of each class, as likely as the words that the class has seen only once.

Words are told apart by 64-bit codes whose last 8 bits hold the ending.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinstar.llm.words import Texts, Words, find_words, hash_words, mix, signed, slices
from clinstar.sources.shared import keep

ENDINGS = 256
WORD_UNITS = 767
END_UNIT = ENDINGS + WORD_UNITS
UNITS = END_UNIT + 1
FREQUENT = 250_000
CLASSES = 48
FEW = 0.1  # added to each class transition
END = np.int64(-256)  # the code of the end of a text; words with this code are astronomically rare


def _tokens(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Token codes of all texts, and where each text's tokens start."""
    codes = hash_words(texts, words)
    last = texts.data[words.starts + words.sizes - 1].astype(np.uint64)
    before = texts.data[words.starts + np.maximum(words.sizes - 2, 0)].astype(np.uint64)
    codes = (codes & ~np.uint64(ENDINGS - 1)) | (mix((last | np.uint64(32)) << np.uint64(8) | before | np.uint64(32)) & np.uint64(ENDINGS - 1))
    return np.insert(signed(codes), words.first[1:], END), words.first + np.arange(len(words.first))


def _counted(keys: list[np.ndarray], numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(at, np.concatenate(numbers)).astype(np.int64)


def _count(texts: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray], name: str) -> DataFrame:
    """How often each key that ``keys_of(tokens)`` returns occurs, batch by batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for part in slices(batch.column(0)):
                key, number = np.unique(keys_of(_tokens(part, find_words(part))[0]), return_counts=True)
                keys.append(key)
                numbers.append(number)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _counted(keys, numbers)], names=[name, "n"])

    return texts.mapInArrow(run, f"{name} bigint, n bigint")


def _look_up(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Each code's place in the sorted table, or -1."""
    if not len(table):
        return np.full(len(codes), -1)
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return np.where(table[at] == codes, at, -1)


def _units(codes: np.ndarray, unit_words: np.ndarray) -> np.ndarray:
    at = _look_up(unit_words, codes)
    units = np.where(at >= 0, at + ENDINGS, codes & (ENDINGS - 1))
    return np.where(codes == END, END_UNIT, units)


def exchange_classes(bigrams: np.ndarray, classes: int) -> np.ndarray:
    """Assign units to classes by exchange: each unit in turn goes to the class that fits best.

    Fit is the log-likelihood of the bigram counts under class transitions, which every move raises.  Stops
    when a sweep over all units moves nothing.
    """
    units = len(bigrams)
    weight = bigrams.sum(0) + bigrams.sum(1)
    order = np.argsort(-weight, kind="stable")
    of = np.empty(units, np.int64)
    of[order] = np.arange(units) % classes
    member = np.zeros((units, classes))
    member[np.arange(units), of] = 1
    after, before = bigrams @ member, bigrams.T @ member
    between = member.T @ after

    def log(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    least = 1e-9 * (1 + log(between.sum()))  # a smaller gain may be a rounding error
    moved = True
    while moved:
        moved = False
        for u in order:
            if not weight[u]:
                break
            old, own = of[u], bigrams[u, u]
            out, into = after[u].copy(), before[u].copy()
            out[old] -= own
            into[old] -= own
            between[old] -= out
            between[:, old] -= into
            between[old, old] -= own
            gain = (log(between + out) - log(between)).sum(1) + (log(between.T + into) - log(between.T)).sum(1)
            loop = np.diagonal(between)
            gain += log(loop + out + into + own) - log(loop + out) - log(loop + into) + log(loop)
            rows, columns = between.sum(1) + into, between.sum(0) + out  # whatever class it goes to
            gain -= log(rows + out.sum() + own) - log(rows) + log(columns + into.sum() + own) - log(columns)
            new = int(np.argmax(gain)) if gain.max() > gain[old] + least else old
            between[new] += out
            between[:, new] += into
            between[new, new] += own
            if new != old:
                of[u] = new
                moved = True
                after[:, old] -= bigrams[:, u]
                after[:, new] += bigrams[:, u]
                before[:, old] -= bigrams[u]
                before[:, new] += bigrams[u]
    return of


def choose_classes(contexts: list[np.ndarray], first: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class in which each word is likeliest, by the classes before it.

    ``contexts`` holds class numbers and how often each occurs before a word; those of word ``i`` start at
    ``first[i]``.  ``table`` counts classes before (rows) and classes of words (columns).
    """
    before, n = contexts
    fit = np.log(table + 1e-3) - np.log(table.sum(0) + 1e-3 * len(table))
    fit[:, table.sum(0) == 0] = -1e3  # nobody joins an empty class
    counts = np.zeros((len(first) - 1, len(table)))
    counts[np.repeat(np.arange(len(counts)), np.diff(first)), before] = n
    return np.argmax(counts @ fit, 1)


def _contexts(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy())])
    rows = column.flatten()
    return [rows.field(0).to_numpy(), rows.field(1).to_numpy()], first


def _settle(contexts: DataFrame, table: np.ndarray) -> np.ndarray:
    """Let all words choose their classes, round by round, until the likelihood no longer rises.

    ``contexts`` has each different ``context`` and how many ``words`` have it.  Returns the final table.
    """
    size = len(table)

    def likelihood(t: np.ndarray) -> float:
        return float((t * np.log(np.maximum(t, 1))).sum() - (t.sum(0) * np.log(np.maximum(t.sum(0), 1))).sum())

    best = -np.inf
    while True:
        def count(batches: Iterator[pa.RecordBatch], table: np.ndarray = table) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size * size)
            for batch in batches:
                (before, n), first = _contexts(batch.column(0))
                of = np.repeat(choose_classes([before, n], first, table), np.diff(first))
                total += np.bincount(before * size + of, n * np.repeat(batch.column(1).to_numpy(), np.diff(first)), size * size)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.astype(np.int64))], names=["cell", "n"])

        found = contexts.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        new = np.zeros(size * size)
        new[found["cell"].to_numpy()] = found["n"].to_numpy()
        new = new.reshape(size, size)
        fit = likelihood(new)
        if fit <= best:
            return table
        best, table = fit, new


@dataclass
class ClassModel:
    """A trained model.  ``words`` (word, n, class) has all words; the arrays have a bounded size."""

    words: DataFrame
    tokens: int
    vocabulary: int
    frequent: np.ndarray
    frequent_n: np.ndarray
    frequent_class: np.ndarray
    unit_words: np.ndarray
    unit_class: np.ndarray
    transition: np.ndarray  # log10 P(class | class before)
    share: np.ndarray  # log10 of what a class's counts are divided by
    unseen: np.ndarray  # log10 P(an unseen word | class before)


def _frequent(counts: DataFrame, most: int) -> pa.Table:
    """At most ``most`` of the most frequent words, ordered by code."""
    level = F.floor(F.log2("n") * 16)
    least, total = 0, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            least = row["level"] + 1
            break
    return counts.where(level >= least).toArrow().sort_by("word")


def _classes_before(codes: np.ndarray, unit_words: np.ndarray, unit_class: np.ndarray) -> np.ndarray:
    """For each token the class of the one before it.  Texts end with an end, so each begins after one."""
    return unit_class[_units(np.concatenate([[END], codes[:-1]])[: len(codes)], unit_words)]


def train(documents: DataFrame, classes: int = CLASSES) -> ClassModel:
    """Train on every whole ``text`` of ``documents``; a null text counts as an empty one."""
    texts = documents.select(F.col("text").cast("string"))
    counts = keep(_count(texts, lambda codes: codes, "word").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("word") != int(END)).orderBy(F.col("n").desc(), "word").limit(WORD_UNITS)
    unit_words = np.sort(top.toArrow()["word"].to_numpy())

    def pairs(codes: np.ndarray) -> np.ndarray:
        units = _units(codes, unit_words)
        return np.concatenate([[END_UNIT], units[:-1]])[: len(units)] * UNITS + units

    found = _count(texts, pairs, "pair").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    bigrams = np.zeros(UNITS * UNITS)
    bigrams[found["pair"].to_numpy()] = found["n"].to_numpy()
    bigrams = bigrams.reshape(UNITS, UNITS)
    unit_class = exchange_classes(bigrams, classes)
    member = np.eye(classes)[unit_class]

    def after(codes: np.ndarray) -> np.ndarray:
        # A word's code without its ending leaves room for the class before it.
        return (codes & ~np.int64(ENDINGS - 1)) | _classes_before(codes, unit_words, unit_class)

    short, before = F.col("pair").bitwiseAND(~(ENDINGS - 1)), F.col("pair").bitwiseAND(ENDINGS - 1).cast("int")
    found = _count(texts, after, "pair").select(short.alias("short"), before.alias("before"), "n").repartition("short")
    found = found.groupBy("short", "before").agg(F.sum("n").alias("n")).groupBy("short")
    contexts = keep(found.agg(F.array_sort(F.collect_list(F.struct("before", "n"))).alias("context")))
    between = _settle(keep(contexts.groupBy("context").agg(F.count("*").alias("words"))), member.T @ bigrams @ member)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = choose_classes(*_contexts(batch.column(1)), between)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chosen.astype(np.int32))], names=["short", "class"])

    chosen = contexts.mapInArrow(choose, "short bigint, class int")
    words = keep(counts.withColumn("short", F.col("word").bitwiseAND(~(ENDINGS - 1))).join(chosen, "short").select("word", "n", "class"))
    table = _frequent(words, FREQUENT)
    sizes, once = np.zeros(classes), np.zeros(classes)
    for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once")).collect():
        sizes[row["class"]], once[row["class"]] = row["n"], row["once"]
    transition = (between + FEW) / (between + FEW).sum(1, keepdims=True)
    share = sizes + once + 1
    unseen = np.log10(transition @ ((once + 1) / share))
    frequent = [table[c].to_numpy() for c in ("word", "n", "class")]
    return ClassModel(words, int(total[0]), int(total[1]), *frequent, unit_words, unit_class, np.log10(transition), np.log10(share), unseen)


def score(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Add the model's log10 probability of each whole text to ``doc_id`` and ``held_out``.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram log10 probability) and score.  A null or empty text is
    just an end.  Rows that repeat a doc_id are scored one by one.  Without training texts every
    token is unknown.
    """
    m = {k: v for k, v in vars(model).items() if isinstance(v, np.ndarray)}
    shared = documents.sparkSession.sparkContext.broadcast(m)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for part in slices(batch.column(2)):
                codes, first = _tokens(part, find_words(part))
                at = _look_up(m["frequent"], codes)
                known = at >= 0
                place = at[known]
                logs, before = np.zeros(len(codes)), _classes_before(codes, m["unit_words"], m["unit_class"])
                logs[known] = np.log10(m["frequent_n"][place] + 1)
                own, of = m["unseen"][before], m["frequent_class"][place]
                own[known] = m["transition"][before[known], of] + np.log10(m["frequent_n"][place]) - m["share"][of]
                rare = np.concatenate([[0], np.cumsum(~known)])[first]
                size = len(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, size),
                        batch.column(1).slice(part.first, size),
                        pa.array(np.diff(first)),
                        pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])),
                        pa.array(np.add.reduceat(logs, first[:-1])),
                        pa.array(np.add.reduceat(own, first[:-1])),
                        pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(codes[~known])),
                        pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(before[~known].astype(np.int32))),
                    ],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "own", "rare", "before"],
                )

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, logs double, own double, rare array<bigint>, before array<int>"
    texts = documents.select(F.col("doc_id").cast("bigint"), "held_out", F.col("text").cast("string"))
    rows = keep(texts.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))
    # Words that tasks don't hold count as unseen so far; for those of the corpus, this is what they add.
    gain = model.transition - model.share - model.unseen[:, None]
    gains = documents.sparkSession.createDataFrame(
        [(i, j, float(g)) for i, line in enumerate(gain) for j, g in enumerate(line)], "before int, class int, gain double"
    )
    rare = rows.select("row", F.explode(F.arrays_zip(F.col("rare").alias("word"), F.col("before").alias("before"))).alias("r")).select("row", "r.*")
    rare = rare.join(model.words, "word").join(F.broadcast(gains), ["before", "class"])  # one row per pair of classes
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("more"), F.sum(F.col("gain") + F.log10("n")).alias("gain"), F.count("*").alias("found")
    )
    more = F.coalesce("more", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(model.tokens + model.vocabulary + 1))).alias("base_score"),
        (F.col("own") + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )
