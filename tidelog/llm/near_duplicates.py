"""Near-duplicate documents: MinHash signatures joined through inverted lists.

Each document is posted under its signature coordinates. Two documents whose
signatures agree in at least ``MATCHES`` coordinates also agree in one of the
rarest ``COORDINATES - MATCHES + 1`` of either, so only that prefix is posted,
and coordinates that no other document has are never posted at all. In a long
list, documents are compared with its most central member, which connects a
large group of copies without pairing them. Then the documents that are not
connected yet are compared: within short lists all of them, and for long lists
those that share a shingle early enough, from the rarest on, to reach the
threshold. A pair has its collisions counted and, from the threshold on, is
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.components import connected_components
from tidelog.llm.hashing import shingle_hashes
from tidelog.session import job_folder

COORDINATES = 64
# Documents that share 80 % of their shingles agree in 38 of 64 coordinates except about once in 20,000 pairs.
MATCHES = 38
# The pairs of longer lists are searched by rare shingles.
SHORT_LIST = 10
# Sets are searched by classes of size, each about 5 % wide.
SIZE_CLASSES = 20

_MULTIPLIERS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.arange(COORDINATES, dtype=np.int64) << 32


def signature(shingles: np.ndarray) -> np.ndarray:
    """One number per coordinate: its place in the upper half, the smallest hash of any shingle in the lower."""
    least = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[at : at + 4096] * _MULTIPLIERS[:, None]).min(axis=1))
    return _PLACES | (least >> np.uint64(32)).astype(np.int64)


def _few(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows a few at a time, so that a worker never holds the results of a whole batch."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            yield batch[at : at + 200]


def _sketches(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few(batches):
            rows = []
            for key, text in batch.itertuples(index=False):
                found = shingle_hashes(text, width)
                # Two independent sums over the set stand for the whole set.
                total = int(found.sum(dtype=np.uint64)), int((found * found).sum(dtype=np.uint64))
                rows.append((key, len(found), b"".join(x.to_bytes(8, "big") for x in total), signature(found) if len(found) else []))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "content", "signature"])

    return run


def _shingle_sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few(batches):
            yield pd.DataFrame({"node": batch["node"], "shingles": [shingle_hashes(x, width).astype(np.int64) for x in batch["text"]]})

    return run


def _stored(table: DataFrame, path: str) -> DataFrame:
    """The same rows from a table of their own, so that later steps do not compute them again."""
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _near_in_size(one: str | Column, other: str | Column, percent: int) -> Column:
    """Whether neither set has too many shingles for the other."""
    return 100 * F.least(one, other) >= percent * F.greatest(one, other)


def _central_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs each document with the most central one of each of its long lists."""
    long = postings.where(f"n > {SHORT_LIST}")
    hubs = long.groupBy("token").agg(F.max(F.struct("weight", "node", "n_shingles")).alias("hub"))
    pairs = long.join(hubs, "token").where((F.col("node") != F.col("hub.node")) & _near_in_size("n_shingles", "hub.n_shingles", percent))
    return pairs.select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct()


def _short_list_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """All pairs of a short list that are not connected."""
    short = postings.where(f"n <= {SHORT_LIST}").select("token", "node", "label", "n_shingles")
    other = short.toDF("token", "node_b", "label_b", "n_shingles_b")
    apart = (F.col("node") < F.col("node_b")) & (F.col("label") != F.col("label_b")) & _near_in_size("n_shingles", "n_shingles_b", percent)
    return short.join(other, "token").where(apart).select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct()


def _long_list_pairs(postings: DataFrame, shingles: DataFrame, percent: int, folder: str) -> DataFrame:
    """Pairs in long lists that are not connected and may share enough shingles.

    Shingles are ordered from the rarest on. The first one that two sets have in
    common bounds what they share: no more than either has from there on. So a
    shingle finds only partners of a size for which that is enough, and most
    shingles find none. Shingles of one component alone connect nothing new;
    they count as the rarest and are left out.
    """
    long = postings.where(f"n > {SHORT_LIST}")
    apart = F.min("label") != F.max("label")
    mixed = long.groupBy("token").agg(apart.alias("apart")).where("apart").select("token")
    members = _stored(long.join(mixed, "token").select("node", "label", "n_shingles").distinct(), f"{folder}/members")

    posted = shingles.join(members, "node").select("node", "label", F.explode("shingles").alias("shingle"))
    shared = posted.groupBy("shingle").agg(F.count("*").alias("n"), apart.alias("apart")).where("apart").select("shingle", "n")
    ordered = posted.select("node", "shingle").join(shared, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("all"))
    posted = ordered.select("node", F.size("all").alias("count"), F.posexplode("all").alias("place", "one")).join(members, "node")
    posted = posted.select("node", "label", "n_shingles", "one.shingle", (F.col("count") - F.col("place")).alias("rest"))

    size_class = lambda size: F.floor(SIZE_CLASSES * F.log(size))
    smallest = F.ceil(F.col("n_shingles") * percent / 100)
    largest = F.floor(F.col("rest") * (100 + percent) / percent) - F.col("n_shingles")
    posted = _stored(posted.where(largest >= smallest).withColumn("own", size_class("n_shingles")).withColumn("smallest", smallest).withColumn("largest", largest), f"{folder}/rare")
    posted = posted.withColumn("sought", F.explode(F.sequence(size_class("smallest"), size_class("largest"))))
    other = posted.select("shingle", F.col("own").alias("sought"), F.col("sought").alias("own"), *(F.col(x).alias(f"{x}_b") for x in ("node", "label", "n_shingles", "rest")))
    enough = (100 + percent) * F.least("rest", "rest_b") >= percent * (F.col("n_shingles") + F.col("n_shingles_b"))
    pairs = posted.join(other, ["shingle", "own", "sought"]).where((F.col("node") < F.col("node_b")) & (F.col("label") != F.col("label_b")) & enough)
    return pairs.select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id, n_shingles, component, kept``.

    Documents are linked when their sets of distinct ``width``-word shingles
    have at least ``percent`` % of their union in common (80 or more);
    ``component`` is the smallest id reachable over links, itself included, and
    one document of each component is kept. Words are separated by ASCII white
    space and compare with A-Z in lower case. A text of fewer words is one
    shingle. Null and empty texts have no shingle, are linked with nothing and
    kept. Ids must be distinct and not null; other columns are ignored.

    Documents with equal sets are handled as one, so a group of exact copies
    costs one row.
    """
    folder = job_folder(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).alias("node"), F.col(text_column).alias("text"))
    sketches = _stored(texts.mapInPandas(_sketches(width), "id long, n_shingles long, content binary, signature array<long>"), f"{folder}/sketches")

    sets = sketches.where("n_shingles > 0").groupBy("n_shingles", "content").agg(F.min("id").alias("node"), F.first("signature").alias("signature"))
    sets = _stored(sets, f"{folder}/sets")

    posted = sets.select("node", F.explode("signature").alias("token"))
    shared = posted.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    tokens = posted.join(shared, "token").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("tokens"), F.sum("n").alias("weight"))
    prefix = F.explode(F.slice("tokens", 1, F.size("tokens") - MATCHES + 1)).alias("list")
    tokens = tokens.where(F.size("tokens") >= MATCHES).select("node", "weight", prefix).select("node", "weight", "list.*")
    postings = _stored(tokens.join(sets.select("node", "n_shingles"), "node"), f"{folder}/postings")

    # Full sets are only needed of documents that can reach the threshold at all.
    posted = postings.select("node").distinct()
    texts = texts.join(posted.hint("merge"), "node", "left_semi")
    shingles = _stored(texts.mapInPandas(_shingle_sets(width), "node long, shingles array<long>"), f"{folder}/shingles")
    signatures = sets.select("node", "signature")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs with enough collisions whose full sets are alike."""
        side = lambda table, name: table.toDF(name, f"{table.columns[1]}_{name}")
        alike = pairs.join(side(signatures, "a"), "a").join(side(signatures, "b"), "b")
        alike = alike.where(F.size(F.array_intersect("signature_a", "signature_b")) >= MATCHES).select("a", "b")
        both = alike.join(side(shingles, "a"), "a").join(side(shingles, "b"), "b")
        both = both.select("a", "b", F.size(F.array_intersect("shingles_a", "shingles_b")).alias("common"), (F.size("shingles_a") + F.size("shingles_b")).alias("total"))
        return both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b").checkpoint()

    links = confirmed(_central_pairs(postings, percent))
    rest = postings.join(connected_components(links), "node", "left").withColumn("label", F.coalesce("root", "node")).drop("root")
    rest = _stored(rest, f"{folder}/labelled")
    pairs = _short_list_pairs(rest, percent).union(_long_list_pairs(rest, shingles, percent, folder)).distinct()
    roots = connected_components(links.union(confirmed(pairs)))

    component = sets.join(roots, "node", "left").select("n_shingles", "content", F.coalesce("root", "node").alias("component"))
    result = sketches.join(component, ["n_shingles", "content"], "left")
    return result.select("id", "n_shingles", F.coalesce("component", "id").alias("component"), (F.coalesce("component", "id") == F.col("id")).alias("kept"))
