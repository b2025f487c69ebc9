"""URL filtering by pattern rules that are looked up through one literal token each.

Everything here is DataFrame functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationwise.llm.common import BROADCAST_ROWS, fresh, lower_ascii

NO_TOKEN = ""


class UrlRule(NamedTuple):
    """A pattern over a URL's host and path, and what to do with URLs that it fits.

    ``||`` at the start stands for the start of the host or of any parent domain, ``^`` for
    the end of a name (anything but a letter or digit, or an end of the URL), and ``*`` for any
    characters. The rest is literal; host names are in lower case.
    """

    pattern: str
    verdict: str

    def regex(self) -> str:
        body = self.pattern.removeprefix("||")
        special = {"^": "(?:[^A-Za-z0-9]|^|$)", "*": ".*"}
        start = r"^(?:[^/]*\.)?" if body != self.pattern else ""
        return start + "".join(special.get(c) or re.escape(c) for c in body)

    def tokens(self) -> list[str]:
        """Runs of letters and digits that every URL that fits has as whole tokens."""
        body = self.pattern.removeprefix("||")
        ends = "" if body != self.pattern else "*"  # without an anchor, a URL may go on at either end
        return [m[1].lower() for m in re.finditer(r"(?<![a-zA-Z0-9*])([a-zA-Z0-9]+)(?![a-zA-Z0-9*])", f"{ends}{body}*")]


# Names that advertising, tracking, gambling, pharmacy, spam and adult sites go by.
UNWANTED = (
    "ad ads adserver adservice banner banners track tracker tracking click clicks popup popups "
    "bet bets betting casino casinos gambling jackpot poker roulette slots "
    "pharmacy pill pills viagra cialis porn sex xxx escort "
    "spam malware phishing warez torrent"
).split()
DEFAULT_RULES = tuple(UrlRule(f"^{name}^", "block") for name in UNWANTED)


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(target: Column) -> Column:
    return F.array_distinct(F.split(F.lower(target), "[^a-z0-9]+"))


def _rule_index(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """(token, rank, pattern, verdict, regex): each rule under the token that fewest URLs have.

    A rule without a token of its own stands under the empty one, which is looked up for all.
    """
    spark = urls.sparkSession
    rows = [(i, r.pattern, r.verdict, r.regex(), r.tokens() or [NO_TOKEN]) for i, r in enumerate(rules)]
    table = spark.createDataFrame(rows, "rule_id int, pattern string, verdict string, regex string, tokens array<string>")
    options = table.select("rule_id", F.explode("tokens").alias("token"))
    wanted = F.array(*(F.lit(t) for t in sorted({t for r in rows for t in r[4]})))
    counts = urls.select(F.explode(F.array_intersect(_tokens(F.col("target")), wanted)).alias("token"))
    counts = counts.groupBy("token").agg(F.count("*").alias("urls"))
    rarest = options.join(counts, "token", "left").groupBy("rule_id").agg(
        F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token"))["token"].alias("token")
    )
    index = table.drop("tokens").join(rarest, "rule_id")
    return F.broadcast(index) if len(rules) <= BROADCAST_ROWS else index


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``pattern`` and ``verdict`` for each ``url``.

    Of the rules that fit, a ``||`` rule goes before others, then the longer pattern, then the
    last by code point. Each rule is indexed by its rarest literal token; a URL's own tokens
    fetch the rules that may fit, and only their regular expressions run. Without a rule,
    ``pattern`` is null and ``default`` the verdict. A null URL, or one without ``://``, has
    neither host nor path. Each distinct URL is judged once. Columns of ``pages`` with those
    names are replaced.
    """
    pages = pages.drop("host", "path", "pattern", "verdict")
    target = F.concat(host_of(F.col("url")), path_of(F.col("url")))
    urls = pages.select(target.alias("target")).distinct()
    looked_up = urls.select("target", F.explode(F.array_union(_tokens(F.col("target")), F.array(F.lit(NO_TOKEN)))).alias("token"))
    fitting = looked_up.join(_rule_index(urls, rules), "token").where("target RLIKE regex")
    order = F.struct(F.col("pattern").startswith("||").alias("anchored"), F.length("pattern").alias("length"))
    best = fitting.groupBy("target").agg(F.max_by(F.struct("pattern", "verdict"), F.struct(order, "pattern")).alias("rule"))
    key, rule = fresh(pages, "target"), fresh(pages, "rule")
    best = best.select(F.col("target").alias(key), F.col("rule").alias(rule))
    judged = pages.withColumn(key, target).join(best, key, "left")
    return judged.withColumns(
        {
            "host": host_of(F.col("url")),
            "path": path_of(F.col("url")),
            "pattern": F.col(rule)["pattern"],
            "verdict": F.coalesce(F.col(rule)["verdict"], F.lit(default)),
        }
    ).drop(key, rule)
