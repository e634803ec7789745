"""The robots exclusion protocol (RFC 9309), as built-in expressions."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storesift.crawl.captures import is_successful
from storesift.functions import urls
from storesift.functions.basics import ColumnOrName, bind, trimmed
from storesift.operators.groups import first_per_key

SITE_KEY = ["run_id", "site"]

_URL_TOKEN_PATTERN = r"%[0-9A-Fa-f]{2}|[^\x00-\x7F]++|[\x00-\x24\x26-\x7F]++|%"
# The escapes of letters, digits and "-._~".
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def extract_site(url: ColumnOrName) -> Column:
    """The authority without user, in lower case and with its port; null without a host."""
    without_user = F.lower(F.substring_index(urls.authority(url), "@", -1))
    return F.when(urls.host(url).isNotNull(), without_user)


def parse_site_rules(robots_captures: DataFrame, user_agent: str) -> DataFrame:
    """Per run and `site`, the `fetch_id` of its first good file and the `rules` for this agent.

    The rules are in order of precedence: longest first, then allow, then by line.
    """
    good = (
        robots_captures.filter(is_successful())
        .withColumn("site", extract_site("url"))
        .dropna(subset="site")
    )
    files = first_per_key(good, SITE_KEY, ["fetched_at", "fetch_id"])
    pattern = F.col("pattern")
    rule = F.struct(
        (-F.length(pattern)).alias("brevity"),
        (F.col("name") == "disallow").alias("forbids"),
        "line_no",
        F.col("value").alias("written"),
        F.split(F.regexp_replace(pattern, r"\$\z", ""), r"\*").alias("pieces"),
        pattern.endswith("$").alias("anchored"),
    )
    rules = (
        _filter_agent_directives(_parse_directives(files), user_agent)
        .filter("name IN ('allow', 'disallow') AND value != ''")
        .withColumn("pattern", _normalise_percent_encoding(F.col("value")))
        .groupBy("fetch_id")
        .agg(F.sort_array(F.collect_list(rule)).alias("rules"))
    )
    return files.select(*SITE_KEY, "fetch_id").join(rules, "fetch_id", "left")


def find_matching_rule(url: ColumnOrName, rules: ColumnOrName) -> Column:
    """The first of the rules that matches: its pattern as `written`, and whether it `forbids`."""
    path = F.coalesce(F.nullif(urls.path(url), F.lit("")), F.lit("/"))
    target = _normalise_percent_encoding(
        F.concat_ws("?", path, F.nullif(urls.query(url), F.lit("")))
    )
    return bind(
        target,
        lambda text: F.get(F.filter(rules, lambda rule: _matches(rule, text)), 0),
    )


def _parse_directives(files: DataFrame) -> DataFrame:
    lines = F.split(F.regexp_replace("body", r"\A\uFEFF|#[^\r\n]*+", ""), r"[\r\n]")
    halves = F.split("line", ":", 2)
    return (
        files.select("fetch_id", F.posexplode(lines).alias("line_no", "line"))
        .filter(F.col("line").contains(":"))
        .withColumns(
            {
                "name": _ascii_lower(trimmed(halves[0])),
                "value": trimmed(F.get(halves, 1)),
            }
        )
    )


def _filter_agent_directives(lines: DataFrame, user_agent: str) -> DataFrame:
    """The lines of the groups that name the best-fitting agent. Each window holds one file."""
    whole_file = Window.partitionBy("fetch_id")
    in_order = whole_file.orderBy("line_no")
    names_agent = F.col("name") == "user-agent"
    agent = F.col("agent")
    opens_group = names_agent & ~F.lag(names_agent, 1, False).over(in_order)
    fits = (agent != "") & _ascii_lower(F.lit(user_agent)).contains(agent)
    best = F.min_by(agent, F.when(fits, F.struct(-F.length(agent), "line_no"))).over(
        whole_file
    )
    applies = F.bool_or(agent == F.col("chosen")).over(
        Window.partitionBy("fetch_id", "group")
    )
    return (
        lines.withColumn("agent", F.when(names_agent, _ascii_lower(F.col("value"))))
        .withColumn("opens_group", opens_group)
        .withColumn("group", F.count_if("opens_group").over(in_order))
        .withColumn("chosen", F.coalesce(best, F.lit("*")))
        .withColumn("applies", applies)
        .filter("applies")
    )


def _matches(rule: Column, target: Column) -> Column:
    """Each piece between stars is taken at its first fit, which needs no backtracking."""
    pieces = rule["pieces"]

    def after(position: Column, piece: Column) -> Column:
        found = F.when(
            position.isNotNull(), F.nullifzero(F.position(piece, target, position))
        )
        return F.when(piece == "", position).otherwise(found + F.length(piece))

    end = F.aggregate(
        F.slice(pieces, 2, F.size(pieces)), F.length(pieces[0]) + 1, after
    )
    fits_end = F.when(F.size(pieces) == 1, target == pieces[0]).otherwise(
        target.endswith(F.element_at(pieces, -1))
    )
    return (
        target.startswith(pieces[0]) & end.isNotNull() & (~rule["anchored"] | fits_end)
    )


def _normalise_percent_encoding(text: Column) -> Column:
    def standard(piece: Column) -> Column:
        return (
            F.when(piece.rlike(_UNRESERVED_ESCAPE_PATTERN), F.url_decode(piece))
            .when(piece.startswith("%"), F.translate(piece, "abcdef", "ABCDEF"))
            .when(F.ascii(piece) > 127, F.url_encode(piece))
            .otherwise(piece)
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_URL_TOKEN_PATTERN), 0), standard),
        "",
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
