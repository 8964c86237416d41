"""Filtering pages by the reputation of their hosts, learnt from labelled pages.

A host's share of good pages is shrunk towards that of its registered domain,
which is shrunk towards that of its suffix, which is shrunk towards that of all
pages. How far depends on how much such groups differ: the strength of each
level's beta prior comes from the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.stored import stored

# Public suffixes of two labels under which anyone can register a domain.
TWO_LABEL_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "co.kr",
    "co.in", "co.za", "com.ar", "com.br", "com.cn", "com.hk", "com.mx", "com.sg", "com.tr", "com.tw", "github.io", "blogspot.com",
)
STRONGEST = 10_000.0  # the prior's strength, in pages, where groups don't differ measurably


def host_of(url: str) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``length``, ``rule`` and ``verdict`` of the longest rule for a page, or null.

    A rule is a host and the start of a path, such as ``example.org/news``, with
    a verdict. It also holds for all subdomains of its host.
    """
    fitting = [F.lit(None).cast("struct<length:int,rule:string,verdict:string>")]
    for rule, verdict in rules:
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def prior_strength(groups: DataFrame) -> float:
    """How many pages a prior weighs, from how much the groups' shares of good pages differ beyond chance.

    ``groups`` has ``labelled`` and ``good`` pages and the ``prior`` share that is
    expected. This is the moment estimate for a beta-binomial distribution.
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    surplus = F.sum((F.col("good") - F.col("labelled") * F.col("prior")) ** 2 / spread - F.col("labelled"))
    alike = (surplus / F.nullif(F.sum(F.col("labelled") * (F.col("labelled") - 1.0)), F.lit(0.0))).alias("alike")
    found = groups.where("labelled > 0").agg(alike).first()["alike"]
    return STRONGEST if found is None or found <= 1 / (STRONGEST + 1) else max(1 / min(found, 1.0) - 1, 1.0)


def shrunk(groups: DataFrame) -> DataFrame:
    """``groups`` with the posterior ``share`` of good pages and the number of pages that it rests on, ``weight``."""
    strength = F.lit(prior_strength(groups))
    weight = strength + F.col("labelled")
    return groups.select("*", ((strength * F.col("prior") + F.col("good")) / weight).alias("share"), weight.alias("weight"))


def host_reputations(pages: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """``host``, ``labelled`` and ``good`` pages, ``share`` and ``weight`` of every host.

    ``pages`` has ``host`` and ``good``: 1, 0, or null for a page without a label.
    """
    ends = [F.substring_index("host", ".", -n) for n in (1, 2, 3)]
    long_suffix = ends[1].isin(*suffixes)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("labelled", "good")]
    hosts = stored(pages.select("host", F.col("good").isNotNull().cast("long").alias("labelled"), "good").groupBy("host").agg(*counts)
                   .select("*", F.when(long_suffix, ends[2]).otherwise(ends[1]).alias("domain"),
                           F.when(long_suffix, ends[1]).otherwise(ends[0]).alias("suffix")), "hosts")
    domains = stored(hosts.groupBy("domain", "suffix").agg(*counts), "domains")
    top = domains.agg(*counts).first()
    suffix_level = shrunk(domains.groupBy("suffix").agg(*counts).withColumn("prior", F.lit((top["good"] + 1) / (top["labelled"] + 2))))
    domain_level = shrunk(domains.join(suffix_level.select("suffix", F.col("share").alias("prior")), "suffix"))
    return shrunk(hosts.join(domain_level.select("domain", F.col("share").alias("prior")), "domain")).select(
        "host", "labelled", "good", "share", "weight")


def judge_pages(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]] = (), least_good: float = 0.5,
                deviations: float = 1.64) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``pages`` has ``page_id`` and ``url``, ``labels`` has unique ``page_id`` and
    ``good`` (1 or 0). The longest fitting rule decides. Without one, a page is
    blocked if its host surely has a share of good pages under ``least_good``:
    if the posterior mean and so many ``deviations`` more are less. Pages without
    a host share the host ''. Repeated pages are judged each.
    """
    parts = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    known = labels.select("page_id", F.col("good").cast("long").alias("good")).where("page_id is not null")
    hosts = host_reputations(parts.select("page_id", "host").join(known, "page_id", "left"))
    surely = F.col("share") + deviations * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    # Only blocked hosts are joined: most often few enough to broadcast, which Spark decides by their size.
    blocked = hosts.where(surely < least_good).select("host", F.lit("block").alias("by_host"))
    judged = parts.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules)).join(blocked, "host", "left")
    return judged.select("page_id", "host", "path", "fitting.rule", F.coalesce("fitting.verdict", "by_host", F.lit("allow")).alias("verdict"))
