"""URL filter: longest-match allow and block rules over host and path.

The rules form one trie.  Its levels are the host's labels from the last to
the first, then the segments of the path, so that everything a host's or a
folder's rules may decide lies on one way down.  A url follows that way and
takes the verdict of the deepest rule it passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass
class Folder:
    """A place in a path: folders below it, and rules that the next segment may start with."""

    folders: dict[str, Folder] = field(default_factory=dict)
    rules: dict[str, tuple[str, str]] = field(default_factory=dict)


@dataclass
class Domain:
    """A place in a host name: domains below it, and the rules of its own paths."""

    domains: dict[str, Domain] = field(default_factory=dict)
    top: Folder = field(default_factory=Folder)


def build_trie(rules: list[tuple[str, str, str]]) -> Domain:
    """A trie of (host, path, verdict); of equal hosts and paths, block wins."""
    root = Domain()
    for host, path, verdict in rules:
        domain = root
        for label in reversed(host.split(".")):
            domain = domain.domains.setdefault(label, Domain())
        *folders, start = path.split("/")
        place = domain.top
        for name in folders:
            place = place.folders.setdefault(name, Folder())
        if place.rules.get(start, ("", ALLOW))[1] != BLOCK:
            place.rules[start] = (host + path, verdict)
    return root


def deepest_rule(trie: Domain, host: str, path: str) -> tuple[str, str] | None:
    """The rule with the longest host, and of those the longest path, that fits."""
    domain, tops = trie, []
    for label in reversed(host.split(".")):
        domain = domain.domains.get(label)
        if domain is None:
            break
        tops.append(domain.top)
    segments = path.split("/")
    for place in reversed(tops):
        found = None
        for i, segment in enumerate(segments):
            starts = [s for s in place.rules if segment.startswith(s)] if place.rules else []
            if starts:
                found = place.rules[max(starts, key=len)]
            place = place.folders.get(segment) if i + 1 < len(segments) else None
            if place is None:
                break
        if found:
            return found
    return None


def url_host(url: Column | str) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def url_path(url: Column | str) -> Column:
    """What follows the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_trie(places: DataFrame, rules: DataFrame) -> DataFrame:
    trie = places.sparkSession.sparkContext.broadcast(build_trie([tuple(r) for r in rules.collect()]))

    @F.arrow_udf("rule string, verdict string")
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [deepest_rule(trie.value, h, p) or (None, None) for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())], ["rule", "verdict"]
        )

    return places.withColumn("_found", judged("_host", "_path"))


def _by_join(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The same decision for rules that fill more than a task's memory: every step of each url's way is looked up.

    Only as many steps are tried as the deepest rule has.
    """
    folders = F.expr("substring_index(path, '/', size(split(path, '/')) - 1)")
    rules = rules.select(
        "host", "verdict", folders.alias("folders"), F.size(F.split("path", "/")).alias("depth"), "path", F.concat("host", "path").alias("rule")
    )
    deepest = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max("depth").alias("depth")).first()
    labels, steps = F.split("_host", r"\."), F.split("_path", "/")
    urls = places.select("_host", "_path").distinct()
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest.labels or 1))), lambda n: F.array_join(F.slice(labels, -n, n), ".")
    )
    depths = F.sequence(F.lit(1), F.least(F.size(steps), F.lit(deepest.depth or 1)))
    ways = urls.select("_host", "_path", F.explode(hosts).alias("host"), depths.alias("depths"), steps.alias("steps"))
    ways = ways.select("_host", "_path", "host", F.explode("depths").alias("depth"), "steps")
    ways = ways.withColumn("folders", F.array_join(F.slice("steps", F.lit(1), F.col("depth") - 1), "/")).drop("steps")
    order = F.struct(F.char_length("host"), F.char_length("path"), F.col("verdict") == BLOCK)
    best = (
        ways.join(rules, ["host", "folders", "depth"])
        .where(F.startswith("_path", F.col("path")))
        .groupBy("_host", "_path")
        .agg(F.max_by(F.struct("rule", "verdict"), order).alias("_found"))
    )
    return places.join(best, ["_host", "_path"], "left")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    otherwise: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
    most_rules: int = 500_000,
) -> DataFrame:
    """The verdict on every url.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains where the url's path starts with
    the rule's.  The longest host wins, then the longest path, then ``block``;
    where no rule fits, the verdict is ``otherwise``.  Up to ``most_rules``
    rules travel to every task as a trie; more are joined, with equal results.

    Returns the id, ``host``, ``path``, ``rule`` (host and path of the rule, or
    null) and ``verdict``.  A null url, or one without ``://``, has an empty
    host and path, which no rule fits.  Repeated rows stay repeated, rules with
    a null are ignored, and so are other columns of both tables.
    """
    lower = F.translate("host", _CAPITALS, _CAPITALS.lower())
    rules = rules.select(lower.alias("host"), "path", "verdict").dropna().distinct()
    places = pages.select(F.col(id_column).alias("_id"), url_host(F.col(url_column)).alias("_host"), url_path(F.col(url_column)).alias("_path"))
    judged = (_by_trie if rules.count() <= most_rules else _by_join)(places, rules)
    return judged.select(
        F.col("_id").alias(id_column),
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", F.lit(otherwise)).alias("verdict"),
    )
