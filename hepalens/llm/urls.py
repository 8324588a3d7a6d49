"""URL filter: host and path rules first, a character language model for all other URLs.

Two smoothed variable-order Markov models learn how accepted and rejected URLs
are spelled, without the parts that the rules themselves ask for: those say nothing
about other sites.  A URL that no rule covers is judged by the difference of the two
log-likelihoods per character, against a threshold calibrated on hosts that the models
have not seen.  Both count every URL that a rule covers; only the counts, whose number is
fixed, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hepalens.llm.arrays import mix, short_runs, text_bytes

#: Host, path prefix and verdict. A rule covers its host with all subdomains; the longest one wins.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Different URLs of each verdict that it takes to learn anything.
LEAST_URLS = 4

#: Share of the hosts of each verdict that are kept back to calibrate the threshold.
HELD_HOSTS = 0.25

#: Longest context in characters, and buckets for counts.
ORDER = 5
BUCKETS = 1 << 18

#: Share of accepted URLs that the calibrated threshold may reject.
ACCEPTED_LOSS = 0.001

#: How far a rejected URL lies on the way from the lowest accepted ones (0) to the typical rejected one (1) at least.
NEARNESS = 0.85

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a URL without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def with_rules(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``pages`` (page_id, url) with host, path, and the rule and verdict of the longest rule that fits.

    ``spelling`` is host and path without what the rule asks for.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.withColumn("host", host).withColumn("path", path)
    rule = verdict = F.lit(None).cast("string")
    # Without a rule, the top-level domain goes: no rule leaves it in.
    spelling = F.concat(F.regexp_extract("host", r"(?s)^(.*\.)?", 0), F.regexp_replace("path", r"^/", ""))
    # From the shortest to the longest, so that the longest is asked first.
    for site, prefix, decision in sorted(rules, key=lambda x: len(x[0] + x[1])):
        fits = (F.concat(F.lit("."), "host").endswith(f".{site}")) & F.col("path").startswith(prefix)
        rule = F.when(fits, site + prefix).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
        own_host = F.left("host", F.length("host") - F.lit(len(site)))
        spelling = F.when(fits, F.concat(own_host, F.substring("path", len(prefix) + 1, 1 << 30))).otherwise(spelling)
    return pages.withColumns({"rule": rule, "rule_verdict": verdict, "spelling": spelling})


def context_buckets(raw: np.ndarray, bounds: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each context length from 0 on, the buckets of every character's context and of both together.

    Near a URL's start, a context is cut short at the start.
    """
    place = np.arange(len(raw)) - np.repeat(bounds[:-1], np.diff(bounds))
    value = raw.astype(np.uint64) + np.uint64(1)
    context = np.zeros(len(raw), np.uint64)
    found = []
    for length in range(order + 1):
        if length:
            earlier = np.zeros(len(raw), np.uint64)
            earlier[length:] = value[:-length]
            context = np.where(place >= length, mix(context * np.uint64(257) + earlier), context)
        both = mix(mix(context) + value)
        found.append(((context % np.uint64(BUCKETS)).astype(np.int64), (both % np.uint64(BUCKETS)).astype(np.int64)))
    return found


class BucketCounts:
    """How often each bucket was a context and a context with its next character, by context length.

    ``owners`` holds the context that a bucket of both belongs to, or ``BUCKETS`` where none was seen.
    """

    def __init__(self, order: int = ORDER) -> None:
        self.contexts, self.pairs = (np.zeros((order + 1, BUCKETS), np.int64) for _ in range(2))
        self.owners = np.full((order + 1, BUCKETS), BUCKETS, np.int64)

    def add(self, raw: np.ndarray, bounds: np.ndarray) -> None:
        for k, (context, both) in enumerate(context_buckets(raw, bounds, len(self.pairs) - 1)):
            self.contexts[k] += np.bincount(context, minlength=BUCKETS)
            self.pairs[k] += np.bincount(both, minlength=BUCKETS)
            np.minimum.at(self.owners[k], both, context)

    def rows(self, verdict: str) -> Iterator[pa.RecordBatch]:
        """The buckets seen, one batch per context length."""
        for k, (contexts, pairs, owners) in enumerate(zip(self.contexts, self.pairs, self.owners, strict=True)):
            seen = np.flatnonzero(contexts + pairs)
            columns = [np.full(len(seen), k), seen, contexts[seen], pairs[seen], owners[seen]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([verdict] * len(seen), pa.string()), *[pa.array(x, pa.int64()) for x in columns]],
                names=["rule_verdict", "length", "bucket", "contexts", "pairs", "owner"],
            )


@dataclass(frozen=True)
class MarkovModel:
    """Counts of contexts, of characters after them, and of different characters after them, by context length."""

    contexts: np.ndarray
    pairs: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, counts: BucketCounts) -> MarkovModel:
        kinds = np.stack([np.bincount(x, minlength=BUCKETS + 1)[:BUCKETS] for x in counts.owners])
        width = np.int32 if counts.contexts.max() < 1 << 30 else np.int64
        return cls(counts.contexts.astype(width), counts.pairs.astype(width), kinds.astype(width))

    @classmethod
    def fit(cls, raw: np.ndarray, bounds: np.ndarray, order: int = ORDER) -> MarkovModel:
        counts = BucketCounts(order)
        counts.add(raw, bounds)
        return cls.of(counts)

    def log_likelihood(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean log probability of each URL's characters; 0 for an empty one.

        Each context length refines the next shorter one's probability, with more
        weight the more often the context was seen and the fewer characters followed it.
        """
        chance = np.full(len(raw), 1 / 256)
        for k, (context, both) in enumerate(context_buckets(raw, bounds, len(self.contexts) - 1)):
            seen, kinds = self.contexts[k][context], np.maximum(self.kinds[k][context], 1)
            chance = (np.minimum(self.pairs[k][both], seen) + kinds * chance) / (seen + kinds)
        total = np.concatenate([[0], np.cumsum(np.log(chance))])
        return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


@dataclass(frozen=True)
class UrlModel:
    """Models of accepted and of rejected URLs."""

    accepted: MarkovModel
    rejected: MarkovModel

    def difference(self, urls: pa.Array) -> np.ndarray:
        raw, bounds = text_bytes(urls)
        return self.accepted.log_likelihood(raw, bounds) - self.rejected.log_likelihood(raw, bounds)


def known_urls(judged: DataFrame, least: int = LEAST_URLS) -> tuple[DataFrame, DataFrame] | None:
    """All different spellings by host that a rule covers: those to learn from, and those to calibrate on.

    A quarter of each verdict's hosts is kept back, those whose hashes come first; a single
    host serves for both.  Hosts are counted by the start of their hash, so that few rows
    reach the driver however many there are.  None if either verdict has fewer than ``least`` spellings.
    """
    start = F.left(F.sha1("host"), F.lit(4))
    ruled = judged.where("rule_verdict is not null and url is not null").select("rule_verdict", "host", "spelling", start.alias("start"))
    hosts = ruled.groupBy("rule_verdict", "start", "host").agg(F.count_distinct(F.xxhash64("spelling")).alias("spellings"))
    starts = hosts.groupBy("rule_verdict", "start").agg(F.count("*").alias("hosts"), F.sum("spellings").alias("spellings")).toPandas()
    learnt = held = F.lit(False)
    for verdict in ("allow", "block"):
        found = starts[starts["rule_verdict"] == verdict].sort_values("start")
        if found["spellings"].sum() < least:
            return None
        running = found["hosts"].cumsum()
        cut = found["start"][running >= HELD_HOSTS * running.max()].iloc[0]
        later = F.col("start") > cut if cut < found["start"].max() else F.lit(True)
        learnt = F.when(F.col("rule_verdict") == verdict, later).otherwise(learnt)
        held = F.when(F.col("rule_verdict") == verdict, F.col("start") <= cut).otherwise(held)
    return tuple(ruled.where(part).select("rule_verdict", "host", "spelling").distinct() for part in (learnt, held))


def spelling_counts(learnt: DataFrame) -> DataFrame:
    """Bucket counts over all rows of ``learnt``: at most one row per verdict, context length and bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, BucketCounts] = {}
        for run in short_runs(batches, "spelling"):
            for verdict in run["rule_verdict"].unique().to_pylist():
                chosen = run.filter(pc.equal(run["rule_verdict"], verdict))
                counts.setdefault(verdict, BucketCounts()).add(*text_bytes(chosen["spelling"]))
        for verdict, found in counts.items():
            yield from found.rows(verdict)

    schema = "rule_verdict string, length long, bucket long, contexts long, pairs long, owner long"
    counted = learnt.select("rule_verdict", "spelling").mapInArrow(count, schema)
    return counted.groupBy("rule_verdict", "length", "bucket").agg(
        F.sum("contexts").alias("contexts"), F.sum("pairs").alias("pairs"), F.min("owner").alias("owner")
    )


def fit_urls(learnt: DataFrame) -> UrlModel:
    """Learn how all accepted and all rejected URLs of ``learnt`` are spelled."""
    counts = {"allow": BucketCounts(), "block": BucketCounts()}
    # At most 3 million short rows, whatever the number of URLs.
    table = spelling_counts(learnt).select(
        F.col("rule_verdict").eqNullSafe("allow").alias("accepted"),
        *[F.col(name).cast(kind).alias(name) for name, kind in (("length", "byte"), ("bucket", "int"), ("owner", "int"))],
        "contexts",
        "pairs",
    ).toArrow()
    for verdict, found in counts.items():
        rows = table.filter(pc.equal(table["accepted"], verdict == "allow"))
        at = rows["length"].to_numpy(), rows["bucket"].to_numpy()
        found.contexts[at], found.pairs[at], found.owners[at] = (rows[x].to_numpy() for x in ("contexts", "pairs", "owner"))
    return UrlModel(MarkovModel.of(counts["allow"]), MarkovModel.of(counts["block"]))


def calibrated_threshold(held: DataFrame, shared: Broadcast) -> float:
    """The difference below which a URL is rejected, from all URLs of hosts that the model has not seen.

    Differences are counted in steps of 0.0001, so that few rows reach the driver however many URLs there are.
    """

    def differences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in short_runs(batches, "spelling"):
            steps = np.rint(shared.value.difference(run["spelling"]) * 10_000).astype(np.int64)
            yield pa.RecordBatch.from_arrays([run["rule_verdict"], pa.array(steps)], names=["rule_verdict", "step"])

    scored = held.select("rule_verdict", "spelling").mapInArrow(differences, "rule_verdict string, step long")
    counted = scored.groupBy("rule_verdict", "step").count().toPandas()

    def quantile(verdict: str, share: float) -> float:
        rows = counted[counted["rule_verdict"] == verdict].sort_values("step")
        ends = rows["count"].cumsum().to_numpy()
        place = share * (ends[-1] - 1)
        below, above = rows["step"].to_numpy()[np.searchsorted(ends, [np.floor(place), np.ceil(place)], side="right")] / 10_000
        return float(below + (above - below) * (place % 1))

    lowest = quantile("allow", ACCEPTED_LOSS)
    # A URL unlike both kinds lies in between, and stays: it has to be much nearer to the rejected ones.
    middle = quantile("block", 0.5)
    return min(lowest, lowest + NEARNESS * (middle - lowest), 0.0)


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """One row per row of ``pages`` (page_id, url) with host, path, rule, verdict and score.

    ``verdict`` is the rule's where one fits, else the model's.  ``score`` is the
    difference of log-likelihoods per character.  An empty or null URL scores 0 and is
    allowed, as the threshold is never above 0; so are all URLs without a rule where there are
    too few with one to learn from (``known_urls``).  Repeated rows are judged each, and an
    empty table gives no rows.
    """
    judged = with_rules(pages.select("page_id", "url"), RULES if rules is None else rules)
    known = known_urls(judged)
    shared = pages.sparkSession.sparkContext.broadcast(fit_urls(known[0]) if known else None)
    threshold = calibrated_threshold(known[1], shared) if known else 0.0

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in short_runs(batches, "spelling"):
            model = shared.value
            scores = model.difference(run["spelling"]) if model else np.zeros(run.num_rows)
            allowed = scores >= threshold
            by_rule = run["rule_verdict"].to_pylist()
            verdicts = [x or ("allow" if fine else "block") for x, fine in zip(by_rule, allowed, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [run["page_id"], run["host"], run["path"], run["rule"], pa.array(verdicts, pa.string()), pa.array(scores)],
                names=["page_id", "host", "path", "rule", "verdict", "score"],
            )

    schema = "page_id long, host string, path string, rule string, verdict string, score double"
    return judged.withColumn("page_id", F.col("page_id").cast("long")).mapInArrow(judge, schema)


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
