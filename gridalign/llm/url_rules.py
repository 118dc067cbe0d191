"""Judge URLs by rules on host and path with one sorted sweep.

A host's labels in reverse, each with a dot, make a key: ``de.example.`` starts the keys of
``example.de`` and all its subdomains, so a rule is an interval of keys and rules nest. URLs and
rules are sorted together by key, and a sweep keeps a stack of the rules that hold at the moment.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_KEYS = 10_000  # keys that the split into ranges is taken from
MAX_RANGES = 512


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """A host's labels in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """For every row of ``pages(page_id, url)``: ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules(host, path, verdict)`` hold for their host and its subdomains where the URL's path starts
    with theirs. The longest rule (host and path) wins, of equally long ones that with the longer host, and of
    the same rule with both verdicts ``block``. ``rule`` is its host and path, null if none holds;
    then the verdict is ``default``. Rules with a null column are ignored.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Equal hosts get different keys, so that a host with many pages can be split.
    salt = F.lower(F.hex(F.xxhash64("page_id", "path")))
    urls = urls.withColumn("key", F.concat(host_key(F.col("host")), F.lit("\x01"), salt))
    sample = [r[0] for r in urls.select("key").orderBy(F.xxhash64("key")).limit(SAMPLE_KEYS).collect()]
    ranges = max(1, min(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_RANGES, len(sample)))
    sample.sort()
    splits = F.array(*(F.lit(sample[i * len(sample) // ranges]) for i in range(1, ranges))) if ranges > 1 else F.array().cast("array<string>")

    def place(key: Column) -> Column:
        return F.size(F.filter(splits, lambda s: s <= key))

    lowered = rules.na.drop(subset=["host", "path", "verdict"]).select(
        F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"), "path", "verdict"
    )
    ruled = lowered.distinct().withColumn("key", host_key(F.col("host")))
    last = place(F.concat("key", F.lit("\U0010ffff")))
    ruled = ruled.withColumn("range", F.explode(F.sequence(place(F.col("key")), last)))
    columns = ["range", "key", "verdict", "page_id", "host", "path"]
    urls = urls.withColumn("range", place(F.col("key"))).withColumn("verdict", F.lit(None).cast("string"))
    ruled = ruled.withColumn("page_id", F.lit(None).cast(dict(pages.dtypes)["page_id"]))
    events = urls.select(*columns).unionByName(ruled.select(*columns))
    ordered = events.repartition(ranges, "range").sortWithinPartitions("range", "key", F.col("verdict").asc_nulls_last())

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, stack = None, []  # the rules of each nested host: key, host, verdict by path, lengths of paths
        for batch in batches:
            kept = []
            for place_, key, verdict, page, host, path in batch.itertuples(index=False, name=None):
                if place_ != at:
                    at, stack = place_, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if verdict is not None:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, host, {}, []))
                    paths, lengths = stack[-1][2:]
                    paths[path] = verdict
                    if len(path) not in lengths:
                        lengths.append(len(path))
                else:
                    kept.append((page, host, path, *_longest(stack, path, default)))
            yield pd.DataFrame(kept, columns=["page_id", "host", "path", "rule", "verdict"])

    kind = dict(pages.dtypes)["page_id"]
    return ordered.mapInPandas(sweep, f"page_id {kind}, host string, path string, rule string, verdict string")


def _longest(stack: list[tuple], path: str, default: str) -> tuple[str | None, str]:
    """The longest rule among those that hold for a path; longer hosts are higher on the stack."""
    best, rule, verdict = (-1, -1), None, default
    for _, host, paths, lengths in stack:
        for length in lengths:
            size = (len(host) + length, len(host))
            if size > best and len(path) >= length and path[:length] in paths:
                best, rule, verdict = size, host + path[:length], paths[path[:length]]
    return rule, verdict
