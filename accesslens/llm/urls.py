"""Allow and block URLs by rules, and carry the decisions over to aliases.

A rule names a host and the start of a path, as in ``example.org/en/``. It
fits pages of that host and its subdomains whose path begins so, and the
longest fitting rule decides. Pages that redirect to one another or name one
canonical address are aliases: a page without a fitting rule is blocked if
any alias is, unless some alias is explicitly allowed.

Aliases are the connected components over redirect and canonical links, which
are found with distributed joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/ ? #``, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _without_dots(path: Column) -> Column:
    """The path with ``.`` and ``..`` resolved; ``..`` at the top stays there."""
    steps = F.split(F.regexp_replace(path, r"(?s)(?<=/)(\.\.?)$", "$1/").substr(F.lit(2), F.length(path) + 1), "/")
    kept = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(F.array_append(done, step)))
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def page_key(url: Column) -> Column:
    """Address of a page whatever the scheme and fragment; null without a host."""
    query = F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1)
    path = F.when(path_of(url) == "", "/").otherwise(_without_dots(path_of(url)))
    return F.when(host_of(url) != "", F.concat(F.lit("//"), host_of(url), path, query))


def matching_rule(host: Column, path: Column, allow: Sequence[str], block: Sequence[str]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null; allow wins between rules of one length.

    Rules become one expression, so this suits some hundreds of them.
    """
    rules = sorted([(r, "allow") for r in allow] + [(r, "block") for r in block], key=lambda x: (-len(x[0]), x[1], x[0]))
    fits = []
    for rule, verdict in rules:
        at, _, start = rule.partition("/")
        of_host = (host == at) | host.endswith("." + at)
        fits.append(F.when(of_host & path.startswith("/" + start),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*fits, none)


def _attribute(tag: Column, name: str) -> Column:
    """Value of an attribute, quoted or not; empty if missing."""
    value = F.regexp_extract(tag, rf"""(?is)(?<![\w-]){name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
    return F.trim(F.regexp_replace(value, r"""^["']|["']$""", ""))


def _decoded(text: Column) -> Column:
    """Character references that addresses use, named or numeric, as plain characters; the ampersand last."""
    names = {"/": "sol", ":": "colon", "?": "quest", "=": "equals", ".": "period", "'": "apos", '"': "quot", "&": "amp"}
    for c, name in names.items():
        text = F.regexp_replace(text, rf"(?i)&(?:{name}|#0*{ord(c)}|#x0*{ord(c):x});", c)
    return text


def html_targets(url: Column, html: Column) -> Column:
    """Array of the absolute addresses that a page's canonical link and its refresh redirect name."""
    tags = F.regexp_extract_all(html, F.lit(r"(?is)(<(?:link|meta)\b[^>]*(?:canonical|refresh)[^>]*>)"), F.lit(1))
    target = F.transform(tags, lambda t: _decoded(
        F.when(F.lower(_attribute(t, "rel")) == "canonical", _attribute(t, "href"))
        .when(F.lower(_attribute(t, "http-equiv")) == "refresh",
              F.regexp_extract(_attribute(t, "content"), r"""(?is)\burl\s*=\s*["']?([^"'\s]*)""", 1))))
    root = F.concat(F.lit("http://"), host_of(url))
    absolute = F.transform(target, lambda t: F.when(t.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), t)
                           .when(t.startswith("//"), F.concat(F.lit("http:"), t)).when(t.startswith("/"), F.concat(root, t))
                           .when(t.startswith("?"), F.concat(root, path_of(url), t))
                           .when(t != "", F.concat(root, F.when(path_of(url) == "", "/").otherwise(
                               F.regexp_extract(path_of(url), r"(?s)^(.*/)?", 1)), t)))
    return F.filter(absolute, lambda t: t.isNotNull())


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], *, page_id: str = "page_id",
               url: str = "url", html: str = "html", redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, decided_by) for every row of ``pages``.

    ``redirects`` adds links a crawler has seen, as two columns of URLs. A
    page without rule or alias is allowed. Null URLs and those without
    ``://`` have an empty host and path, fit no rule and have no aliases.
    Repeated rows are judged alike.
    """
    address = F.col(url)
    own = pages.select(F.col(page_id).alias("page_id"), host_of(address).alias("host"), path_of(address).alias("path"),
                       page_key(address).alias("page")).withColumn("own", matching_rule(F.col("host"), F.col("path"), allow, block))
    links = (pages.select(page_key(address).alias("a"), F.explode(html_targets(address, F.col(html))).alias("target"))
             .select("a", page_key(F.col("target")).alias("b")))
    if redirects is not None:
        links = links.union(redirects.select(*[page_key(F.col(c)) for c in redirects.columns]))
    aliases = connected_components(links)
    as_url = F.concat(F.lit("http:"), F.col("node"))
    ruled = aliases.withColumn("rule", matching_rule(host_of(as_url), path_of(as_url), allow, block))
    of_group = ruled.groupBy("component").agg(F.min("rule.verdict").alias("by_alias"))  # "allow" sorts before "block"
    by_alias = aliases.join(of_group.where(F.col("by_alias").isNotNull()), "component").select(F.col("node").alias("page"), "by_alias")
    decided = F.when(F.col("own").isNotNull(), "rule").when(F.col("by_alias").isNotNull(), "alias").otherwise("default")
    return own.join(by_alias, "page", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "by_alias", F.lit("allow")).alias("verdict"), decided.alias("decided_by"))
