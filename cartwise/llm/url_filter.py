"""Deciding on web addresses by host rules and learned path templates.

Rules name a host (with all its subdomains) and a path prefix; the longest
that fits decides.  Addresses that no rule covers are judged by a tree of path
templates, learned for each host from labelled addresses:

* a path is cut into segments, and variable segments (numbers, identifiers,
  dates, long mixed names) become wildcards, as does every segment that many
  siblings vary in;
* sibling branches with statistically similar label rates are merged;
* an address is rejected when the smoothed share of bad labels on its template
  is high, where each level's share is drawn towards that of the level above:
  branches, the host, all addresses.  Without a template of its own, an address
  has the share of the closest level above that has labels.

Counts are summed before they are shuffled, so a host with a third of all
addresses is no burden.  Everything runs as DataFrame functions.  A NULL
address, or one without ``://``, has an empty host and path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.ranking import materialize
from cartwise.sources.tables import read_table

#: (rule, verdict); a rule is a host and the beginning of a path.
WEB_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Labelled addresses that a broader level counts for in a narrower one's share.
PRIOR_WEIGHT = 20.0
#: Sibling segments above which rare names at a place in the path are taken as variable, and labels from which a name is not rare.
MOST_SIBLINGS, ENOUGH_LABELS = 50, 10
#: Standard errors by which merged branches' label rates may lie apart.
SIMILAR = 2.0

_VARIABLE = r"^(\d+([._-]\w+)*|[0-9a-fA-F-]{8,}|\w*\d\w*\d\w*|.{40,})$"


def with_parts(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path`` of the address in column ``url``."""
    rest = F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return df.withColumns({"host": F.translate(host, upper, upper.lower()),
                           "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def with_rule(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add the longest rule that fits ``host`` and ``path``, and its verdict; NULL where none does."""
    fits, verdicts = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):  # the longest is asked first
        host, slash, path = rule.partition("/")
        fit = F.concat(F.lit("."), F.col("host")).endswith("." + host) & F.col("path").startswith(slash + path)
        fits, verdicts = F.when(fit, F.lit(rule)).otherwise(fits), F.when(fit, F.lit(verdict)).otherwise(verdicts)
    return df.withColumns({"rule": fits, "rule_verdict": verdicts})


def with_segments(df: DataFrame) -> DataFrame:
    """Add the path segments as array ``segments``, variable ones as ``*``."""
    segments = F.filter(F.split("path", "/+"), lambda s: s != "")
    return df.withColumn("segments", F.transform(segments, lambda s: F.when(s.rlike(_VARIABLE), F.lit("*")).otherwise(s)))


def template_shares(paths: DataFrame) -> DataFrame:
    """The share of bad labels to expect on each path, from the labels on it and on the levels above.

    ``paths`` has one row per ``site`` and ``segments``, with its number of
    labels ``n`` and of bad ones ``bad``.  Added are the closest ``template``
    with labels (NULL where the site has none), the smoothed ``share``, and
    whether the template ``fits`` the whole path, not only its beginning.
    """
    labelled = paths.where("n > 0")
    base = labelled.agg(F.coalesce(F.sum("bad") / F.sum("n"), F.lit(0.0)).alias("base"))  # one row
    # at a place with many names those of few labels become one wildcard; a name with labels of its own stays
    names = labelled.select("site", "n", F.posexplode("segments").alias("place", "segment")).groupBy("site", "place", "segment").agg(
        F.sum("n").alias("labels"))
    wide = names.groupBy("site", "place").agg(F.count("*").alias("names")).where(F.col("names") > MOST_SIBLINGS).select(
        "site", "place", F.lit(True).alias("wide"))
    known = names.where(F.col("labels") >= ENOUGH_LABELS).select("site", "place", "segment", F.lit(True).alias("known"))
    steps = paths.select("site", "segments", "n", "bad", F.posexplode_outer("segments").alias("place", "segment")).join(
        wide, ["site", "place"], "left").join(known, ["site", "place", "segment"], "left")
    name = F.when(F.col("wide") & F.col("known").isNull(), "*").otherwise(F.col("segment"))
    general = steps.groupBy("site", "segments").agg(
        F.first("n").alias("n"), F.first("bad").alias("bad"),
        F.array_sort(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", name.alias("name"))))).alias("general"))
    general = general.withColumn("general", F.col("general.name"))
    above = F.transform(F.sequence(F.lit(0), F.size("general")), lambda k: F.concat_ws("/", "site", F.slice("general", 1, k)))
    levels = general.select(
        "site", "segments", "n", "bad", F.posexplode(above).alias("depth", "template"))
    whole = F.col("depth") == F.size("segments")
    tree = levels.where("n > 0").groupBy("depth", "template").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.max(whole).alias("ends"))
    # siblings in order of their bad share: a new branch begins where the step to the next is significant
    tree = tree.withColumns({"rate": F.col("bad") / F.col("n"), "parent": F.regexp_replace("template", "/[^/]*$", "")})
    siblings = Window.partitionBy("depth", "parent").orderBy("rate", "template")
    error = lambda r, n: (r * (1 - r) + 0.25 / n) / n
    tree = tree.withColumns({"last_rate": F.lag("rate").over(siblings), "last_n": F.lag("n").over(siblings)})
    apart = F.col("rate") - F.col("last_rate") > SIMILAR * F.sqrt(
        error(F.col("rate"), F.col("n")) + error(F.col("last_rate"), F.col("last_n")))
    tree = tree.withColumn("branch", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(siblings))
    branch = Window.partitionBy("depth", "parent", "branch")
    tree = tree.select("template", F.struct("depth", F.sum("n").over(branch).alias("n"), F.sum("bad").over(branch).alias("bad"),
                                            "template", "ends").alias("level"))
    found = levels.select("site", "segments", "depth", "template").join(tree, "template", "left").groupBy("site", "segments").agg(
        F.sort_array(F.collect_list("level")).alias("levels")).crossJoin(F.broadcast(base))
    closest = F.get("levels", F.size("levels") - 1)
    share = F.aggregate("levels", F.col("base"), lambda s, x: (x["bad"] + PRIOR_WEIGHT * s) / (x["n"] + PRIOR_WEIGHT))
    return found.select("site", "segments", closest["template"].alias("template"), share.alias("share"), F.coalesce(
        closest["ends"] & (closest["depth"] == F.size("segments")), F.lit(False)).alias("fits"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", bad: Column | None = None,
          reject_at: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``share`` and ``verdict`` (allow or block) to ``pages``.

    ``bad`` labels addresses for the templates (1 bad, 0 good, NULL unknown).
    An address that no template fits then has the share of the closest level
    above it with labels: a branch, its site or all addresses.

    By default the addresses that a rule decides are the labelled ones.  Rules
    pick out branches and say nothing of those beside them, so these labels
    count only where a template fits the whole path; other addresses are allowed.
    """
    added = ("host", "path", "rule", "rule_verdict", "segments", "template", "share", "fits", "verdict", "site")
    pages = pages.select(*[c for c in pages.columns if c == url or c not in added])
    parts = with_segments(with_rule(with_parts(pages, url), rules))
    # subdomains of one site share their templates
    parts = parts.withColumn("site", F.regexp_extract("host", r"([^.]*\.[^.]*\.[^.]*|[^.]*\.[^.]*|[^.]*)$", 1))
    label = F.when(F.col("rule_verdict") == "block", 1).when(F.col("rule_verdict") == "allow", 0) if bad is None else bad
    shares = template_shares(materialize(parts.groupBy("site", "segments").agg(
        F.count(label).alias("n"), F.coalesce(F.sum(label.cast("int")), F.lit(0)).alias("bad"))))
    if bad is None:
        shares = shares.where("fits")
    return parts.join(materialize(shares), ["site", "segments"], "left").withColumn("verdict", F.coalesce(
        "rule_verdict", F.when(F.col("share") >= reject_at, "block"), F.lit("allow"))).drop("site", "segments", "rule_verdict", "fits")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, the rule that covers it and the verdict."""
    return judge(read_table(spark, folder, "pages").select("page_id", "url"), WEB_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "share")
