"""URL filter: character models of accepted and rejected URLs.

Two Markov models give each character of a URL a probability after the three before it,
mixed with those after two, one and none so that unseen contexts fall back on shorter
ones. A URL's score is the mean difference of the log-likelihoods per character. The cutoff
is calibrated on URLs that the models have not seen.

URLs use few characters: letters in one case, one class for digits, ten signs and one
class for the rest. All four-character windows of that alphabet fit into a table of a
few megabytes, so the model has the same size for any number of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emitwise.llm.words import text_slices
from emitwise.sources.tables import read_table

#: Host names of sites that sell or advertise often carry one of these; they label URLs as rejected examples.
SPAM_WORDS = "ads adult bets betting bonus casino cheap coupon dating discount gambling jackpot loans lottery pills poker porn replica spam viagra xxx".split()
SIGNS = ".-/_?=&%#:"
DEPTH = 4
LETTERS = 2 + 26 + 1 + len(SIGNS)  # start, other, letters, digit, signs
CODES = np.ones(256, np.int64)
CODES[[*range(ord("a"), ord("z") + 1)]] = CODES[[*range(ord("A"), ord("Z") + 1)]] = np.arange(2, 28)
CODES[[*range(ord("0"), ord("9") + 1)]] = 28
CODES[[ord(c) for c in SIGNS]] = np.arange(29, 29 + len(SIGNS))

#: One URL in so many calibrates the cutoff and does not train the models.
HELD_OUT = 5
#: The cutoff rejects at most this share of the accepted URLs held out.
FALSE_REJECTS = 0.005
STEPS = 400


def parse_url(url: Column) -> tuple[Column, Column]:
    """Host (in lower case) and path; both empty for null or a URL without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    fold = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(fold, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one.

    A rule like ``example.net/en/`` fits that host and all below it if the path starts with
    ``/en/``.
    """
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):
        of_host, slash, start = name.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def windows(urls: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Codes of all four-character windows, one for each character, with the bounds of each URL's run."""
    for part in text_slices(urls):
        codes = CODES[part.data]
        place = np.arange(len(codes)) - np.repeat(part.bounds[:-1], np.diff(part.bounds))
        joined = codes.copy()
        for back in range(1, DEPTH):
            earlier = np.concatenate([np.zeros(back, np.int64), codes])[: len(codes)]
            joined += np.where(place >= back, earlier, 0) * LETTERS**back
        yield part.first, joined, part.bounds


def count_windows(labelled: DataFrame) -> np.ndarray:
    """Window counts of rejected (row 0) and accepted (row 1) URLs. Each task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, LETTERS**DEPTH), np.int64)
        for batch in batches:
            accepted = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, codes, bounds in windows(batch.column(0)):
                of = np.repeat(accepted[first : first + len(bounds) - 1], np.diff(bounds))
                sums += np.bincount(of * LETTERS**DEPTH + codes, minlength=sums.size).reshape(sums.shape)
        found = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(found), pa.array(sums.ravel()[found])], ["code", "n"])

    found = labelled.select("url", "accepted").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * LETTERS**DEPTH)
    counts[found["code"].to_numpy(np.int64)] = found["n"]
    return counts.reshape(2, *[LETTERS] * DEPTH)


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a character after the ones before it, for every window.

    A context mixes its own frequencies with those of the context one shorter, which weigh
    as much as the number of different characters seen after it.
    """
    shorter = np.full(LETTERS, 1 / LETTERS)
    for depth in range(1, DEPTH + 1):
        own = counts.sum(axis=tuple(range(DEPTH - depth)))
        total, kinds = own.sum(-1, keepdims=True), (own > 0).sum(-1, keepdims=True)
        shorter = np.where(total > 0, (own + kinds * shorter) / np.maximum(total + kinds, 1), shorter)
    return np.log(shorter)


def score_urls(urls: DataFrame, model: np.ndarray) -> DataFrame:
    """Adds ``score``, the mean log-likelihood difference per character; 0 for an empty or null URL."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, codes, bounds in windows(batch.column("url")):
                sums = np.concatenate([[0.0], np.cumsum(model[codes])])
                scores[first : first + len(bounds) - 1] = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
            yield pa.record_batch([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema.fields)
    return urls.mapInArrow(score, f"{kinds}, score double")


def fit(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """The score table and the cutoff from URLs with a column ``accepted``.

    Without examples of both kinds nothing can be told apart: the cutoff is then minus infinity
    and every URL is allowed.
    """
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    counts = count_windows(labelled.where(~held_out))
    if not counts.reshape(2, -1).sum(1).all():
        return np.zeros(LETTERS**DEPTH, np.float32), -np.inf
    rejected, accepted = log_probabilities(counts[0]), log_probabilities(counts[1])
    model = (accepted - rejected).astype(np.float32).ravel()
    # a histogram of fixed size stands for the scores
    step = F.least(F.greatest(F.floor(F.col("score") * (STEPS / 8)), F.lit(-STEPS)), F.lit(STEPS)).alias("step")
    seen = score_urls(labelled.where(held_out & F.col("accepted")).select("url"), model).groupBy(step).count().orderBy("step").collect()
    allowed = FALSE_REJECTS * sum(r["count"] for r in seen)
    below = 0
    for r in seen:
        if below + r["count"] > allowed:
            return model, r["step"] / (STEPS / 8)
        below += r["count"]
    return model, 0.0


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judges every URL of ``pages`` (``page_id``, ``url``): ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    A rule that fits decides; all other URLs are blocked if their score is below the cutoff.
    Hosts with a word from :data:`SPAM_WORDS` are the rejected examples, the others the
    accepted ones. URLs that occur several times count several times.
    """
    host, path = parse_url(F.col("url"))
    urls = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    spam = F.col("host").rlike(r"(^|[.-])(" + "|".join(SPAM_WORDS) + r")([.-]|$)")
    model, cutoff = fit(urls.where("url IS NOT NULL").select("url", (~spam).alias("accepted")))
    rule, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    own = F.when(F.col("score") < F.lit(cutoff), "block").otherwise("allow")
    return score_urls(urls, model).select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "score")


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges the URLs of all pages under the crawl's four rules."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    return filter_urls(read_table(spark, tables_dir, "pages"), rules)
