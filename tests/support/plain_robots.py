"""A pure-Python, line-by-line reference parser for robots.txt, used to verify the Spark job."""

import re
from functools import cache
from urllib.parse import quote, unquote

from tests.support import plain_urls
from tests.support.plain_urls import trim


def get_site(url):
    return (
        plain_urls.split(url)[1].rpartition("@")[2].lower()
        if plain_urls.get_host(url)
        else None
    )


def check_url_permission(body, user_agent, url):
    """Return the highest-precedence matching pattern (or None) and whether the URL is allowed."""
    _, _, path, query, _ = plain_urls.split(url)
    target = _normalise_percent_encoding((path or "/") + (f"?{query}" if query else ""))
    rules = _parse_rules(body, user_agent)
    matches = (
        (pattern, is_allowed)
        for regex, pattern, is_allowed in rules
        if regex.match(target)
    )
    return next(matches, (None, True))


@cache
def _parse_rules(body, user_agent):
    groups, prev_directive = [([], [])], None
    for line in re.split("[\r\n]", body.removeprefix("\ufeff")):
        directive, colon, value = line.partition("#")[0].partition(":")
        if colon:
            directive = trim(directive).encode().lower()
            value = trim(value)
            if directive == b"user-agent":
                groups += [([], [])] * (prev_directive != directive)
                groups[-1][0].append(value.encode().lower())
            elif directive in (b"allow", b"disallow") and value:
                groups[-1][1].append((value, directive == b"allow"))
            prev_directive = directive
    matching_agents = [
        a
        for agents, _ in groups
        for a in agents
        if a and a in user_agent.encode().lower()
    ]
    agent = max(matching_agents, key=len, default=b"*")
    rules = [
        rule
        for agents, group_rules in groups
        if agent in agents
        for rule in group_rules
    ]
    rules.sort(
        key=lambda rule: (-len(_normalise_percent_encoding(rule[0])), not rule[1])
    )
    return [
        (_compile_pattern(_normalise_percent_encoding(pattern)), pattern, is_allowed)
        for pattern, is_allowed in rules
    ]


def _compile_pattern(pattern):
    regex = ".*".join(map(re.escape, pattern.removesuffix("$").split("*")))
    return re.compile(regex + r"\Z" * pattern.endswith("$"), re.DOTALL)


def _normalise_percent_encoding(text):
    def normalise_match(match):
        if not match[0].startswith("%"):
            return quote(match[0])
        decoded = unquote(match[0])
        return decoded if re.fullmatch("[A-Za-z0-9_.~-]", decoded) else match[0].upper()

    return re.sub(r"%[0-9A-Fa-f]{2}|[^\x00-\x7f]", normalise_match, text)
