"""Pure-Python reference implementations of the URL functions, based on RFC 3986."""

import re
from urllib.parse import parse_qsl, urlencode

FIXED_PARAMS = dict(
    cc="us", l="english", category1="998", ndl="1", ignore_preferences="1"
)

_URL_PATTERN = re.compile(
    r"(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.DOTALL
)


def trim(text):
    return None if text is None else text.strip(" \t\r\n")


def split(url):
    """Return (scheme, authority, path, query, fragment), with None where a delimiter is absent."""
    return _URL_PATTERN.fullmatch(url).groups()


def join(scheme, authority, path, query, fragment):
    prefix = f"{scheme.lower()}:" if scheme else ""
    prefix += "" if authority is None else f"//{authority}"
    return (
        prefix
        + path
        + (f"?{query}" if query else "")
        + (f"#{fragment}" if fragment else "")
    )


def get_host(url):
    host_port = (split(url)[1] or "").rpartition("@")[2]
    ip_literal = re.match(r"\[[^\]]*\]", host_port)
    return (
        ip_literal[0] if ip_literal else host_port.partition(":")[0]
    ).lower() or None


def path(url):
    return split(url)[2]


def parse_query_pairs(url):
    return parse_qsl(split(url)[3] or "", keep_blank_values=True)


def parse_query_params(url):
    """Map each query parameter to its non-empty values, preserving their order."""
    params = {}
    for name, value in parse_query_pairs(url):
        if value:
            params.setdefault(name, []).append(value)
    return params


def replace_query(url, params):
    scheme, authority, url_path, _, fragment = split(url)
    return join(scheme, authority, url_path, urlencode(params, doseq=True), fragment)


def rewrite_url(url, token):
    return replace_query(url, parse_query_params(url) | FIXED_PARAMS | dict(snr=token))


def canonicalise_url(url):
    scheme, authority, url_path, _, _ = split(url)
    if not scheme or not get_host(url):
        return url
    return join(
        scheme,
        authority.lower(),
        url_path or "/",
        urlencode(sorted(parse_query_pairs(url))),
        None,
    )


def is_allowed_domain(url, job):
    allowed_domains = ["store.shop.example"] + ["hub.example"] * (job == "reviews")
    host = get_host(url) or ""
    return any(
        host == domain or host.endswith(f".{domain}") for domain in allowed_domains
    )


def resolve_url(base_url, link):
    base_scheme, base_authority, base_path, base_query, _ = split(base_url)
    scheme, authority, link_path, query, fragment = split(trim(link))
    if scheme or authority is not None:
        return join(
            scheme or base_scheme,
            authority,
            remove_dot_segments(link_path),
            query,
            fragment,
        )
    if not link_path:
        query = base_query if query is None else query
        return join(base_scheme, base_authority, base_path, query, fragment)
    if not link_path.startswith("/"):
        base_is_root = base_authority is not None and not base_path
        link_path = (
            "/" if base_is_root else base_path[: base_path.rfind("/") + 1]
        ) + link_path
    return join(
        base_scheme, base_authority, remove_dot_segments(link_path), query, fragment
    )


def remove_dot_segments(input_path):
    output_path = ""
    while input_path:
        if input_path.startswith(("../", "./")):
            input_path = input_path.partition("/")[2]
        elif input_path.startswith("/./") or input_path == "/.":
            input_path = "/" + input_path[3:]
        elif input_path.startswith("/../") or input_path == "/..":
            output_path = output_path.rpartition("/")[0]
            input_path = "/" + input_path[4:]
        elif input_path in (".", ".."):
            input_path = ""
        else:
            segment = re.match("/?[^/]*", input_path)[0]
            output_path = output_path + segment
            input_path = input_path[len(segment) :]
    return output_path
