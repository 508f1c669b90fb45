"""Log probabilities of texts under a hashed maximum-entropy language model.

A word's class has two parts: its topic, which is the most frequent word of the
texts it occurs in, and its frequency band within the topic. One softmax gives
the topic after the words before, a second one the band within that topic; each
adds up hashed features of those words (n-grams, skips and classes). Within a
class, words have the shares of their counts.

Texts are encoded once, in pieces of some megabytes that each list their own
distinct words. Counts over the whole corpus are joined to those lists, so no
task and no broadcast holds the vocabulary, which grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm import words
from tidelog.session import job_folder

# Topics, and bands of each topic.
WAYS = 16
# Rows of each softmax's weight table, as a power of two.
ROW_BITS = 14
# Topics follow from all features of the words before, bands from the first so many.
BAND_FEATURES = 2
# Every round trains on its share of the texts, then the tasks' weights are averaged.
ROUNDS = 3
RATE = 0.15
TOKENS_AT_ONCE = 1 << 14
# Weights stay within these limits, so that no exponential overflows.
LARGEST = 20.0
# Counts are told apart by eighths of a power of two, up to 2^60.
COUNT_LEVELS = 480
# Averaged weights travel in so many parts.
SLICES = 32

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


# --- encoding ------------------------------------------------------------------


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece: its documents, its distinct words with their counts in training texts, and the texts as word numbers."""
    for batch in words.pieces(batches, "text"):
        data, limits = words.text_bytes(batch.column("text"))
        found, rows, _ = words.find_words(data, limits, words.plain_words(data))
        codes, distinct = words.encoded(found)
        per_text = np.bincount(rows, minlength=batch.num_rows)
        # The end of a text is the empty word.
        end = len(distinct)
        codes = np.insert(codes, np.cumsum(per_text), end)
        sizes = per_text + 1
        rows = np.repeat(np.arange(batch.num_rows), sizes)
        trained = batch.column("trained").to_numpy(zero_copy_only=False)[rows]

        pairs, times = np.unique(rows * (end + 1) + codes, return_counts=True)
        pair_rows, pair_codes = np.divmod(pairs, end + 1)
        times[pair_codes == end] = 0
        order = np.lexsort((times, pair_rows))
        commonest = pair_codes[order[np.append(np.flatnonzero(np.diff(pair_rows[order])), len(order) - 1)]]
        names = np.append(words.crc32(distinct), np.uint32(0)) & np.uint32(0xFFFF)
        topic = np.zeros(end + 1, np.int32)
        topic[codes] = names[commonest][rows]

        # Frequent words get small numbers, and equal bytes of all numbers lie together, which compresses well.
        n = np.bincount(codes, minlength=end + 1)
        by_count = np.argsort(-n, kind="stable")
        number = np.empty(end + 1, np.uint32)
        number[by_count] = np.arange(end + 1)
        planes = np.ascontiguousarray(number[codes].view(np.uint8).reshape(-1, 4).T)
        listed = pa.concat_arrays([distinct, pa.array([b""], pa.large_binary())]).take(pa.array(by_count)).cast(pa.binary())
        learnt = np.bincount(codes[trained], minlength=end + 1)[by_count]
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        columns = [one(batch.column("id")), one(pa.array(sizes, pa.int32())), one(batch.column("trained")), pa.array([planes.tobytes()], pa.binary()),
                   one(listed), one(pa.array(learnt, pa.int32())), one(pa.array(topic[by_count]))]
        yield pa.RecordBatch.from_arrays(columns, ["ids", "sizes", "trained", "codes", "words", "n", "topics"])


def _with_counts(encoded: DataFrame) -> DataFrame:
    """The pieces with, for each word of their lists, its count ``c`` in all training texts, its topic and a short hash."""
    listed = encoded.select("piece", F.posexplode(F.arrays_zip("words", "n", "topics")).alias("code", "w"))
    listed = listed.select("piece", "code", F.xxhash64("w.words").alias("hash"), F.col("w.n").alias("n"), F.col("w.topics").alias("topic"))
    # A word has one row per piece at most, so a frequent word is no large group.
    same = Window.partitionBy("hash")
    most = F.max(F.struct("n", "topic")).over(same)
    counted = listed.select("piece", F.struct("code", F.sum("n").over(same).alias("c"), most["topic"].alias("topic"), F.shiftright("hash", 48).cast("short").alias("short")).alias("w"))
    lists = counted.groupBy("piece").agg(F.array_sort(F.collect_list("w")).alias("w"))
    return encoded.drop("words", "topics").join(lists, "piece").select(
        "ids", "sizes", "trained", "codes", "n", F.col("w.c").alias("c"), F.col("w.topic").alias("topic"), F.col("w.short").alias("short"))


class Piece:
    """One row of the encoded corpus, as arrays."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        def column(name: str) -> np.ndarray:
            return batch.column(name)[row].values.to_numpy(zero_copy_only=False)

        self.ids, self.sizes, self.trained = batch.column("ids")[row].values, column("sizes"), column("trained")
        self.c, self.n, self.topic, self.short = column("c"), column("n"), column("topic"), column("short")
        planes = np.frombuffer(batch.column("codes")[row].as_buffer(), np.uint8).reshape(4, -1)
        self.codes = np.ascontiguousarray(planes.T).view(np.uint32).ravel()

    def keep(self, texts: np.ndarray) -> None:
        """Forget the tokens of other texts."""
        self.codes, self.sizes = self.codes[np.repeat(texts, self.sizes)], self.sizes[texts]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield Piece(batch, row)


# --- classes -------------------------------------------------------------------


def _level(c: np.ndarray) -> np.ndarray:
    return np.minimum((8 * np.log2(np.maximum(c, 1))).astype(np.int64), COUNT_LEVELS - 1)


def _masses(topics: np.ndarray | None) -> Callable:
    """Occurrences per topic; given the topics that count on their own, per place in that list and level of count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, distinct = np.zeros(1 << 16 if topics is None else WAYS * COUNT_LEVELS), 0.0
        for piece in _pieces(batches):
            place = piece.topic if topics is None else topics[piece.topic] * COUNT_LEVELS + _level(piece.c)
            total += np.bincount(place, weights=piece.n, minlength=len(total))
            # Each piece adds its part of a word's occurrences, which come to one over all pieces.
            distinct += float((piece.n / np.maximum(piece.c, 1)).sum())
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen]), pa.array(np.where(np.arange(len(seen)) == 0, distinct, 0.0))], ["place", "mass", "words"])

    return run


class Classes:
    """Which class each word has, and how often the words of each class occur."""

    def __init__(self, corpus: DataFrame):
        def masses(topics: np.ndarray | None) -> DataFrame:
            found = corpus.mapInArrow(_masses(topics), "place long, mass double, words double")
            return found.groupBy("place").agg(F.sum("mass").alias("mass"), F.sum("words").alias("words"))

        self.topics = np.full(1 << 16, WAYS - 1)
        for place, row in enumerate(masses(None).orderBy(F.desc("mass"), "place").limit(WAYS - 1).collect()):
            self.topics[row.place] = place
        mass, distinct = np.zeros((WAYS, COUNT_LEVELS)), 0.0
        for row in masses(self.topics).collect():
            mass[divmod(row.place, COUNT_LEVELS)] = row.mass
            distinct += row.words
        self.tokens, self.distinct = int(mass.sum()), round(distinct)
        # Bands of about equal mass, from frequent to rare; an unknown word is one more of the last.
        down = mass[:, ::-1].cumsum(axis=1)[:, ::-1]
        self.bands = np.minimum((WAYS * (down - mass) / np.maximum(down[:, :1], 1)).astype(np.int64), WAYS - 1)
        self.unknown = (WAYS - 1) * WAYS + self.bands[-1, 0]
        self.mass = np.bincount((np.arange(WAYS)[:, None] * WAYS + self.bands).ravel(), weights=mass.ravel(), minlength=WAYS * WAYS)
        self.mass[self.unknown] += 1
        by_topic = self.mass.reshape(WAYS, WAYS)
        shares = [by_topic.sum(axis=1) / by_topic.sum(), by_topic / np.maximum(by_topic.sum(axis=1, keepdims=True), 1)]
        self.first, self.second = (np.log(np.maximum(share, 1e-30)).astype(np.float32) for share in shares)

    def of(self, piece: Piece) -> np.ndarray:
        topic = self.topics[piece.topic]
        return np.where(piece.c > 0, topic * WAYS + self.bands[topic, _level(piece.c)], self.unknown)


# --- the model -----------------------------------------------------------------


def _features(piece: Piece, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token, the keys of the features of the words before it, and its class."""
    place = np.arange(len(piece.codes)) - np.repeat(np.cumsum(piece.sizes) - piece.sizes, piece.sizes)
    word, own = piece.short.view(np.uint16).astype(np.uint64)[piece.codes], classes[piece.codes]

    def before(values: np.ndarray, back: int) -> np.ndarray:
        moved = np.zeros(len(values), np.uint64)
        moved[back:] = values[: max(len(values) - back, 0)].astype(np.uint64) + np.uint64(1)
        return np.where(place >= back, moved, np.uint64(0))

    last, skipped = before(word, 1), before(word, 2)
    topics = before(own // WAYS, 2) * np.uint64(64) + before(own // WAYS, 3)
    keys = [before(own, 1) * np.uint64(4096) + topics, last, last * _SPREAD + skipped, skipped]
    return np.stack([(key ^ np.uint64(kind << 50)) * _SPREAD for kind, key in enumerate(keys)]), own


def _rows(keys: np.ndarray, topic: np.ndarray | int) -> np.ndarray:
    """The weight rows of feature keys; each topic has its own for its bands."""
    mixed = keys ^ (keys >> np.uint64(29)) ^ (np.asarray(topic, np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return ((mixed * _SPREAD) >> np.uint64(64 - ROW_BITS)).astype(np.uint16)


def _log_softmax(weights: np.ndarray, rows: np.ndarray, bias: np.ndarray) -> np.ndarray:
    scores = weights.take(rows[0], axis=0) + bias
    for more in rows[1:]:
        scores += weights.take(more, axis=0)
    scores -= np.log(np.exp(scores) @ np.ones((WAYS, 1), np.float32))
    return scores


def _learn(weights: np.ndarray, squares: np.ndarray, used: np.ndarray, rows: np.ndarray, bias: np.ndarray, target: np.ndarray) -> None:
    """One gradient step on some tokens, with a rate per weight row that falls as its gradients add up."""
    gradient = -np.exp(_log_softmax(weights, rows, bias))
    gradient[np.arange(len(target)), target] += 1
    rows, by_class = rows.astype(np.intp), gradient.T.astype(np.float64, order="C")
    total = np.zeros((WAYS, len(weights)))
    for one in rows:
        used += np.bincount(one, minlength=len(weights))
        for place, values in enumerate(by_class):
            total[place] += np.bincount(one, weights=values, minlength=len(weights))
    squares += (total**2).mean(axis=0)
    weights += (RATE * total / np.sqrt(squares + 1)).T
    np.clip(weights, -LARGEST, LARGEST, out=weights)


def _trained(model: Callable[[], np.ndarray], classes: Callable[[], Classes], turn: int) -> Callable:
    """Train on one share of the texts; emit each row's weights times its uses, and its uses."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = classes(), model().copy()
        squares, used = np.zeros(weights.shape[:2], np.float32), np.zeros(weights.shape[:2])
        for piece in _pieces(batches):
            piece.keep(piece.trained & (np.arange(len(piece.sizes)) % ROUNDS == turn))
            keys, own = _features(piece, known.of(piece))
            for start in range(0, len(own), TOKENS_AT_ONCE):
                some = slice(start, start + TOKENS_AT_ONCE)
                topic, band = np.divmod(own[some], WAYS)
                _learn(weights[0], squares[0], used[0], _rows(keys[:, some], WAYS), known.first, topic)
                _learn(weights[1], squares[1], used[1], _rows(keys[:BAND_FEATURES, some], topic), known.second[topic], band)
        sums = np.concatenate((weights * used[:, :, None], used[:, :, None]), axis=2).astype(np.float32)
        parts = [part.tobytes() for part in np.split(sums.reshape(-1, WAYS + 1), SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "sums"])

    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each slice, one at a time."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column("slice").to_pylist(), batch.column("sums")):
            sums = np.frombuffer(sums.as_buffer(), np.float32).astype(np.float64)
            total[part] = total[part] + sums if part in total else sums
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([sums.tobytes() for sums in total.values()], pa.binary())], ["slice", "sums"])


def train(corpus: DataFrame, classes: Callable[[], Classes]) -> np.ndarray:
    """The weights of both softmaxes. Every training text is used once; the driver holds one table of fixed size."""
    spark = corpus.sparkSession
    weights = np.zeros((2, 1 << ROW_BITS, WAYS), np.float32)
    schema = "slice int, sums binary"
    for turn in range(ROUNDS):
        sent = spark.sparkContext.broadcast(weights)
        parts = corpus.mapInArrow(_trained(lambda sent=sent: sent.value, classes, turn), schema).repartition(SLICES, "slice").mapInArrow(_added, schema).collect()
        sums = np.concatenate([np.frombuffer(row.sums) for row in sorted(parts, key=lambda row: row.slice)]).reshape(2, -1, WAYS + 1) if parts else np.zeros((2, 1, WAYS + 1))
        weights = np.where(sums[:, :, -1:] > 0, sums[:, :, :-1] / np.maximum(sums[:, :, -1:], 1), weights).astype(np.float32)
        sent.unpersist()
    return weights


def _scored(model: Callable[[], np.ndarray], classes: Callable[[], Classes]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = classes(), model()
        for piece in _pieces(batches):
            of_word = known.of(piece)
            keys, own = _features(piece, of_word)
            logs = np.log(np.maximum(piece.c, 1) / known.mass[of_word])[piece.codes]
            for start in range(0, len(own), TOKENS_AT_ONCE):
                some = slice(start, start + TOKENS_AT_ONCE)
                topic, band = np.divmod(own[some], WAYS)
                at = np.arange(len(topic))
                logs[some] += _log_softmax(weights[0], _rows(keys[:, some], WAYS), known.first)[at, topic]
                logs[some] += _log_softmax(weights[1], _rows(keys[:BAND_FEATURES, some], topic), known.second[topic])[at, band]
            base = np.log10((piece.c + 1) / (known.tokens + known.distinct + 1))[piece.codes]
            heads = np.cumsum(piece.sizes) - piece.sizes
            sums = [np.add.reduceat(values, heads) for values in ((piece.c > 0)[piece.codes].astype(np.int64), base, logs / np.log(10))]
            tokens = pa.array(np.full(len(heads), known.tokens))
            yield pa.RecordBatch.from_arrays([piece.ids, pa.array(~piece.trained), pa.array(piece.sizes, pa.int64()), pa.array(sums[0]), tokens, pa.array(sums[1]), pa.array(sums[2])],
                                             ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, train_on: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the documents where ``train_on`` holds; the others
    are held out. Tokens are words without ASCII white space, with A-Z in lower
    case, and one end per text; null texts only have the end. ``score`` is the
    model's log10 probability of the text, ``base_score`` that of a word
    frequency model with one added to every count. Words that no training text
    has count as one unknown word in both. Ids may repeat or be null; other
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "language-model")
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), F.coalesce(train_on, F.lit(False)).alias("trained"))
    encoded = texts.mapInArrow(_encoded, f"ids array<{kind}>, sizes array<int>, trained array<boolean>, codes binary, words array<binary>, n array<int>, topics array<int>")
    encoded.withColumn("piece", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/encoded")
    _with_counts(spark.read.parquet(f"{folder}/encoded")).write.option("compression", "zstd").parquet(f"{folder}/corpus")
    corpus = spark.read.parquet(f"{folder}/corpus")

    classes = spark.sparkContext.broadcast(Classes(corpus))
    model = spark.sparkContext.broadcast(train(corpus, lambda: classes.value))
    schema = f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return corpus.mapInArrow(_scored(lambda: model.value, lambda: classes.value), schema)
