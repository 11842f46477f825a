"""Allow and block verdicts for web pages that also reach a page's aliases.

A page's url is judged by the longest rule that fits it. Redirects and canonical links
join urls to groups of aliases; a url without a rule takes its group's verdict, in which
an explicit allow wins over a block. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimfold.llm.components import connected_components
from dimfold.llm.stored import stored

# The link's address in <link rel="canonical" href=...>, and in a refresh <meta>, in either order of attributes.
CANONICAL = [r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""]
REDIRECT = [r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?((?:&#?\w+;|[^"'\s>;])+)"""]
# Character references of ASCII characters, by name or number.
NAMED = {"amp": "&", "quot": '"', "apos": "'", "lt": "<", "gt": ">"}
REFERENCE = r"(?i)^&(?:amp|quot|apos|lt|gt|#0*\d{2,3}|#x0*[0-7][0-9a-f]);$"


@dataclass(frozen=True)
class Rule:
    """``text`` is a host, which stands for its subdomains too, followed by the start of a path."""

    text: str
    allow: bool


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, allow) of the longest rule that fits, else null. The rules are a list held in code."""
    chosen = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        name, slash, rest = rule.text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(chosen)
    return chosen


def _node(host: Column, url: Column) -> Column:
    """A url without scheme and fragment."""
    return F.xxhash64(host, F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def _decoded(text: Column) -> Column:
    """``text`` with its references to ASCII characters replaced, each once."""

    def character(part: Column) -> Column:
        name = F.lower(F.regexp_extract(part, r"^&#?(\w+);$", 1))
        code = F.when(name.startswith("x"), F.conv(F.substring(name, 2, 20), 16, 10)).otherwise(name).try_cast("int")
        known = F.lit(None).cast("string")
        for key, value in NAMED.items():
            known = F.when(name == key, value).otherwise(known)
        return F.when(part.rlike(REFERENCE), F.coalesce(known, F.when(code < 128, F.char(code)), part)).otherwise(part)

    parts = F.regexp_extract_all(text, F.lit(r"(&#?\w+;|[^&]+|&)"), F.lit(1))
    return F.when(text.contains("&"), F.array_join(F.transform(parts, character), "")).otherwise(text)


def _without_dots(path: Column) -> Column:
    """A path whose ``.`` and ``..`` steps are taken."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    step = lambda done, s: (F.when(s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(s == ".", done).otherwise(F.concat(done, F.array(s))))
    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array(F.lit("")), step)
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(taken, "/")).otherwise(path)


def _resolved(to: Column, url: Column) -> Column:
    """The address that a link ``to`` has on the page at ``url``; null if it leads to no other address of a host."""
    path, rest = F.regexp_extract(to, r"(?s)^([^?#]*)", 1), F.regexp_extract(to, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.regexp_replace(path_of(url), "[^/]*$", "")
    full = (F.when(path == "", path_of(url)).when(path.startswith("/"), _without_dots(path))
            .otherwise(_without_dots(F.concat(F.when(folder == "", "/").otherwise(folder), path))))
    return (F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(to.rlike("^[^/?#]*://"), to))
            .when(to.startswith("//"), F.concat(F.lit("http:"), to))
            .when(~to.startswith("#"), F.concat(F.lit("http://"), host_of(url), full, rest)))


def judge_pages(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Judge every page: (id_col, host, path, rule, verdict), one row per input row.

    ``verdict`` is ``allow`` or ``block``: the fitting rule's, else the group's of aliases,
    else ``allow``. A null url, or one without ``://``, has an empty host and path and no
    aliases. Relative links are resolved against the page's url. Other columns are ignored.
    """
    url, html = F.coalesce(F.col(url_col), F.lit("")), F.col(html_col)
    targets = F.array(*[F.regexp_extract(html, pattern, 1) for pattern in CANONICAL + REDIRECT])
    found = (pages.filter(F.col(url_col).contains("://") & html.isNotNull()).select(url.alias("url"), F.explode(targets).alias("to")).filter("to <> ''")
             .withColumn("to", _decoded(F.col("to"))))
    linked = stored(found.select("url", _resolved(F.col("to"), F.col("url")).alias("to")), "page_links").filter("to IS NOT NULL")
    edges = linked.select(_node(host_of(F.col("url")), F.col("url")).alias("a"), _node(host_of(F.col("to")), F.col("to")).alias("b"))
    groups = connected_components(edges)

    ends = linked.select("url").union(linked.select("to")).select(
        _node(host_of(F.col("url")), F.col("url")).alias("node"), fitting_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["allow"].alias("allow"))
    decided = groups.join(ends.filter("allow IS NOT NULL"), "node").groupBy("component").agg(F.max("allow").alias("allowed"))
    aliases = groups.join(decided, "component").select("node", "allowed")

    judged = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"), _node(host_of(url), url).alias("node"))
    judged = judged.withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules)).join(aliases, "node", "left")
    allow = F.coalesce(F.col("own.allow"), F.col("allowed"), F.lit(True))
    return judged.select(id_col, "host", "path", F.col("own.rule").alias("rule"), F.when(allow, "allow").otherwise("block").alias("verdict"))
