"""URL verdicts from rules, and from path templates learned from labelled urls."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.sources.tables import reusable

#: Path segments that a template tells apart; deeper ones share one template.
DEPTH = 3
#: A segment stays as it is if it has this share of its branch, and so many pages.
KEPT_SHARE, KEPT_PAGES = 0.05, 3
#: Purity from which a template is rejected, and the neutral labels added to each.
REJECTED_PURITY, PRIOR_LABELS, PRIOR_PURITY = 0.8, 2.0, 0.5
#: Share of a template's pages that must have labels before it is rejected.
LEAST_COVERED = 0.05
#: Branches with labels from which a section speaks for those without.
LEAST_VARIED = 3
#: Chi-squared value, at two degrees of freedom, from which two branches differ (5 %).
DIFFERENT = 5.99
#: Tasks over which the pages of one template may spread.
LANES = 32

_MERGED = "host string, template string, merged string, purity double, covered double"


def url_host(url: str | Column) -> Column:
    """The host of a url with A to Z in lower case; empty for null or a url without ``://``."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """The path of a url, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (``host/path``) that fits a url or a subdomain's, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def with_templates(urls: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Add the ``template`` of each (``host``, ``path``, ``rule``, ``ruled``) in its host's tree.

    Segments are compared in one form: without percent codes, in lower case, and empty ones
    left out. Level by level, a segment stays if it is frequent among the pages of its
    branch; others, and all with a digit, become ``*``. Where only some pages of
    a branch have a label in ``ruled``, their segments without digits stay apart from ``*``, however rare, and
    are named as in the rule, if there is one.
    """
    plain = F.transform(F.split("path", "/"), lambda s: F.lower(F.coalesce(F.try_url_decode(s), s)))
    segments = F.filter(plain, lambda s: s != "")
    placed = urls.withColumn("segments", segments).withColumn("template", F.lit(""))
    deepest = placed.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(min(depth, deepest)):
        placed = placed.withColumn("segment", F.get("segments", F.lit(level)))
        branch = ["host", "template"]
        sizes = placed.where("segment IS NOT NULL").groupBy(*branch, "segment").agg(
            F.count("*").alias("n"), F.count("ruled").alias("ruled_n"), F.max("rule").alias("rule")
        )
        totals = sizes.groupBy(*branch).agg(F.sum("n").alias("total"), F.sum("ruled_n").alias("ruled_total"))
        is_frequent = (F.col("n") >= KEPT_PAGES) & (F.col("n") >= KEPT_SHARE * F.col("total"))
        has_digit = F.col("segment").rlike("[0-9]")
        is_apart = (F.col("ruled_n") > 0) & (F.col("ruled_total") < F.col("total")) & ~has_digit
        in_rule = F.get(F.filter(F.split(F.regexp_replace("rule", "^[^/]*", ""), "/"), lambda s: s != ""), F.lit(level))
        is_whole = (F.col("ruled_n") < F.col("n")) | in_rule.isNull() | (in_rule == F.col("segment"))
        name = F.when(is_frequent & ~has_digit | is_apart & is_whole, F.col("segment"))
        name = name.when(is_apart, F.concat(in_rule, F.lit("*")))
        known = sizes.join(totals, branch).select(*branch, "segment", name.alias("name")).where("name IS NOT NULL")
        placed = placed.join(known, [*branch, "segment"], "left")
        name = F.coalesce("name", F.lit("*"))
        step = F.when(F.col("segment").isNotNull(), F.concat(F.lit("/"), name)).otherwise("")
        placed = placed.withColumn("template", F.concat("template", step)).drop("segment", "name")
    return placed.drop("segments")


def differ(a: Sequence[int], b: Sequence[int]) -> bool:
    """Whether two branches have different mixes of allowed, blocked and unlabelled pages (chi-squared test).

    One without any label always differs from one with labels.
    """
    if any(a[:2]) != any(b[:2]):
        return True
    total = sum(a) + sum(b)
    value = 0.0
    for row in (a, b):
        for x, y, own in zip(a, b, row):
            expected = (x + y) * sum(row) / total
            value += (own - expected) ** 2 / expected if expected else 0.0
    return value > DIFFERENT


def merge_branches(templates: pd.DataFrame) -> pd.DataFrame:
    """Merge the similar branches of one host and judge each merged template.

    From the deepest level up, templates that are alike but for one segment are
    merged, most frequent first, unless their labels differ. Purity is smoothed towards
    that of the section, the first segment, if labels are found in several of its branches. So a
    template with few labels is judged like its section, but not like other sections. A host has at most
    ``(1 / KEPT_SHARE + 1) ** DEPTH`` templates, and some for each rule.
    """
    names = templates["template"].tolist()
    mixes: dict[tuple[str, ...], list[int]] = {}
    merged = {t: tuple(t.split("/")[1:]) for t in names}
    for t, *mix in zip(names, templates["allowed"], templates["blocked"], templates["unlabelled"]):
        mixes[merged[t]] = mix
    for level in reversed(range(max(map(len, mixes)))):
        siblings = defaultdict(list)
        for segments in mixes:
            if len(segments) > level and segments[level] != "*":
                siblings[segments[:level], segments[level + 1 :]].append(segments)
        moved = {}
        for (before, after), group in siblings.items():
            clusters: list[tuple[list, list[int]]] = []
            for segments in sorted(group, key=lambda s: (-sum(mixes[s]), s)):
                for members, mix in clusters:
                    if not differ(mix, mixes[segments]):
                        members.append(segments)
                        mix[:] = [x + y for x, y in zip(mix, mixes[segments])]
                        break
                else:
                    clusters.append(([segments], list(mixes[segments])))
            for members, mix in clusters:
                # Named after the most frequent member and the number of others.
                others = f"|{len(members) - 1}" if len(members) > 1 else ""
                name = (*before, members[0][level] + others, *after)
                moved.update(dict.fromkeys(members, name))
                for segments in members:
                    del mixes[segments]
                mixes[name] = mix
        merged = {t: moved.get(s, s) for t, s in merged.items()}
    labelled = templates[templates["allowed"] + templates["blocked"] > 0]["template"]
    varied = Counter(merged[t][:1] for t in labelled)
    sections = defaultdict(lambda: [0, 0, 0])
    for segments, mix in mixes.items():
        sections[segments[:1]] = [x + y for x, y in zip(sections[segments[:1]], mix)]

    def judged(mix: Sequence[int], usual: float) -> tuple[float, float]:
        n = mix[0] + mix[1]
        return (mix[1] + PRIOR_LABELS * usual) / (n + PRIOR_LABELS), n / max(1, sum(mix))

    rows = []
    for t in names:
        section = merged[t][:1]
        whole = judged(sections[section], PRIOR_PURITY) if varied[section] >= LEAST_VARIED else (PRIOR_PURITY, 0.0)
        own = judged(mixes[merged[t]], whole[0])
        rows.append((templates["host"].iloc[0], t, "/" + "/".join(merged[t]), own[0], max(own[1], whole[1])))
    return pd.DataFrame(rows, columns=["host", "template", "merged", "purity", "covered"])


def judge_urls(pages: DataFrame, rules: dict[str, str], labels: DataFrame | None = None) -> DataFrame:
    """Allow or block each of (``page_id``, ``url``).

    ``rules`` map ``host/path`` to ``allow`` or ``block``; the longest that fits
    decides. Its urls, and those of ``labels`` (``page_url``, ``label``), are the examples from
    which the path templates of their host learn: a template is rejected if the smoothed share of
    blocked ones among its labelled urls reaches ``REJECTED_PURITY``, and if these are at least
    ``LEAST_COVERED`` of its urls. Urls without a rule get
    their template's verdict, and are allowed where there is too little to go by. Returns ``page_id``,
    ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.
    """
    urls = pages.select("page_id", "url", F.lit(None).cast("string").alias("label"), F.lit(True).alias("is_page"))
    if labels is not None:
        urls = urls.unionByName(labels.select(F.lit(None).alias("page_id"), F.col("page_url").alias("url"), "label", F.lit(False).alias("is_page")))
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    urls = urls.select("page_id", "is_page", "label", url_host("url").alias("host"), url_path("url").alias("path"))
    urls = urls.withColumn("rule", rule).withColumn("ruled", F.coalesce(by_rule, "label"))
    placed = reusable(with_templates(reusable(urls)))
    templates = placed.groupBy("host", "template").agg(
        F.count_if(F.col("ruled") == "allow").alias("allowed"),
        F.count_if(F.col("ruled") == "block").alias("blocked"),
        F.count_if(F.col("ruled").isNull()).alias("unlabelled"),
    )
    judged = templates.groupBy("host").applyInPandas(merge_branches, _MERGED)
    is_rejected = (F.col("purity") >= REJECTED_PURITY) & (F.col("covered") >= LEAST_COVERED)
    learned = F.when(is_rejected, "block").otherwise("allow")
    # There are far fewer templates than pages: each is repeated, so that the pages of a large one spread over tasks.
    judged = judged.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    lane = F.pmod(F.hash("page_id", "path"), F.lit(LANES)).alias("lane")
    return placed.where("is_page").select("*", lane).join(judged, ["host", "template", "lane"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"),
        F.col("merged").alias("template"), "purity",
    )
