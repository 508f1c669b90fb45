"""Decide which URLs to keep: by rules first, then by character language models.

URLs that a rule decides train two models, one of accepted and one of rejected
URLs. Any other URL is kept or blocked by which model explains it better.

The models are variable-order Markov models: each context of up to ``ORDER``
characters is interpolated with the one a character shorter. Their n-grams are
a table that grows with the URLs, and each piece of URLs is joined to the
n-grams that it has; no task and no broadcast holds a model.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tidelog.session import job_folder

ORDER = 5
END = "\n"
CHARACTERS = 256
# URLs are scored in pieces of two to the power of so many.
PIECE_BITS = 14
# The threshold lies between scores that differ by about this part.
STEPS = 10_000


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits the ``host`` and ``path`` columns; else null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        found.append(F.when(((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path), rule))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def _grams(url: str) -> Column:
    """Each character of a URL, the end included, after up to ``ORDER`` characters before it."""
    return F.expr(f"transform(sequence(1, length({url}) + 1), at -> substring(concat({url}, '\\n'), greatest(at - {ORDER}, 1), least(at, {ORDER + 1})))")


def _endings(gram: str) -> Column:
    """An n-gram and all shorter ones that it ends with."""
    return F.expr(f"transform(sequence(1, length({gram})), size -> right({gram}, size))")


def _model(labelled: DataFrame, listed: DataFrame) -> DataFrame:
    """Every n-gram of ``listed`` with what both models know: ``gram, accepted, accepted_rest, rejected, rejected_rest``.

    The chance of an n-gram's last character is the first number, plus the rest
    times its chance after a context that is a character shorter.
    """
    labels = ["accepted", "rejected"]
    counted = labelled.select("accepted", F.explode(_grams("url")).alias("gram")).groupBy("gram").agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    unseen = listed.select("gram", *(F.lit(0).cast("long").alias(label) for label in labels))
    counts = counted.select(F.explode(_endings("gram")).alias("gram"), *labels).union(unseen).groupBy("gram").agg(*(F.sum(label).alias(label) for label in labels))
    # A context has one row per character that follows it, however frequent it is.
    same = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
    for label in labels:
        counts = counts.withColumns({f"{label}_kinds": F.count_if(F.col(label) > 0).over(same), f"{label}_all": F.sum(label).over(same)})
    columns = []
    for label in labels:
        kinds, total = F.col(f"{label}_kinds"), F.col(f"{label}_kinds") + F.col(f"{label}_all")
        columns += [F.when(total > 0, F.col(label) / total).otherwise(0.0).alias(label), F.when(total > 0, kinds / total).otherwise(1.0).alias(f"{label}_rest")]
    return counts.select("gram", *columns)


def _scored(urls: pa.Table, model: pa.Table) -> pa.Table:
    """Per URL the difference of the two models' log-likelihoods per character, the end included."""
    chances, ratios = {"": (1 / CHARACTERS, 1 / CHARACTERS)}, {}
    known = zip(*(model.column(name).to_pylist() for name in ("gram", "accepted", "accepted_rest", "rejected", "rejected_rest")))
    for gram, accepted, accepted_rest, rejected, rejected_rest in sorted(known, key=lambda row: len(row[0])):
        shorter = chances[gram[1:]]
        chances[gram] = accepted + accepted_rest * shorter[0], rejected + rejected_rest * shorter[1]
        ratios[gram] = math.log(chances[gram][0]) - math.log(chances[gram][1])
    scores = []
    for url in urls.column("url").to_pylist():
        url = (url or "") + END
        scores.append(sum(ratios[url[max(0, at - ORDER) : at + 1]] for at in range(len(url))) / len(url))
    return urls.select(["id", "url"]).append_column("score", pa.array(scores, pa.float64()))


def _threshold(steps: list[Row]) -> float:
    """The score that best separates accepted from rejected URLs, both kinds weighing the same.

    ``steps`` has the number of both kinds between the scores ``low`` and ``high``.
    """
    steps = sorted(steps, key=lambda step: step.low)
    accepted, rejected = max(1, sum(step.accepted for step in steps)), max(1, sum(step.rejected for step in steps))
    # Start with everything accepted, then move the threshold up past one step at a time.
    right = best = 0
    found = steps[0].low - 1 if steps else 0.0
    for k, step in enumerate(steps):
        right += step.rejected * accepted - step.accepted * rejected
        following = steps[k + 1].low if k + 1 < len(steps) else step.high + 1
        if right > best:
            best, found = right, (step.high + following) / 2
    return found


def filter_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: ``id, url, host, path, rule, score, verdict``.

    Rules are ``host/path`` and fit their host and all its subdomains where the
    URL's path starts with the rule's; the longest that fits decides. For other
    URLs, null included, ``score`` is the difference of the two models'
    log-likelihoods per character, and the verdict is allow from a threshold on.

    The models learn from four fifths of the different URLs that rules decide;
    the threshold is calibrated on all others of them. If rules decide no URL
    of one label, all other URLs are allowed. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder, kind = job_folder(spark, "urls"), pages.schema[id_column].dataType.simpleString()
    piece = F.shiftright(F.monotonically_increasing_id(), PIECE_BITS).alias("piece")
    pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), piece).write.parquet(f"{folder}/pages")
    stored = spark.read.parquet(f"{folder}/pages")

    def judged(urls: DataFrame) -> DataFrame:
        return urls.withColumns({"host": url_host("url"), "path": url_path("url")}).withColumn("rule", _longest_rule([*block, *allow]))

    def labelled(urls: DataFrame, held_out: bool) -> DataFrame:
        chosen = (F.pmod(F.xxhash64("url", F.lit(1)), F.lit(5)) == 0) == held_out
        return judged(urls.where(chosen)).where("rule is not null").withColumn("accepted", F.col("rule").isin(*allow))

    learnt = labelled(stored.select("url").distinct(), held_out=False).select("url", "accepted")
    listed = stored.select("piece", F.explode(_grams("coalesce(url, '')")).alias("gram")).distinct()
    listed.select("piece", F.explode(_endings("gram")).alias("gram")).distinct().write.parquet(f"{folder}/grams")
    listed = spark.read.parquet(f"{folder}/grams")
    known = listed.join(_model(learnt, listed), "gram")
    scored = stored.groupBy("piece").cogroup(known.groupBy("piece")).applyInArrow(_scored, f"id {kind}, url string, score double")
    scored.write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")

    both = learnt.agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")).first()
    held_out = labelled(scored.select("url", "score").distinct(), held_out=True).groupBy(F.floor(F.col("score") * STEPS))
    steps = held_out.agg(F.min("score").alias("low"), F.max("score").alias("high"), F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    threshold = _threshold(steps.collect()) if both.accepted and both.rejected else -math.inf

    method = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    verdict = F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isNotNull(), "block").otherwise(method)
    return judged(scored).select("id", "url", "host", "path", "rule", "score", verdict.alias("verdict"))
