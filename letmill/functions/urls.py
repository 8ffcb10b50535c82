"""Extract hosts, canonicalise URLs and resolve links. Percent-encoding is never applied."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_remove,
    concat,
    concat_ws,
    contains,
    expr,
    get,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

from letmill.functions.text import clean_text, null_if_empty

PHOTO_SEPARATOR = ";"

_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:"
# Capture groups: origin, path, and query plus fragment (RFC 3986, appendix B).
_URL_PARTS = r"(?s)\A((?:[^:/?#]+:)?(?://[^/?#]*)?)([^?#]*)(.*)"


def url_host(url: Column | str) -> Column:
    """Return the lowercase host without userinfo or port, or null. Tolerates spaces in the path."""
    host = regexp_extract(url, r"://(?:[^/?#]*@)?(\[[^/?#\]]*\]|[^/?#:]*)", 1)
    return null_if_empty(lower(host))


def is_allowed_domain(url: Column | str, domain: Column | str) -> Column:
    """Check whether the URL is on `domain` or one of its subdomains. A null domain allows every URL."""
    dot = lit(".")
    matches_domain = concat(dot, url_host(url)).endswith(concat(dot, lower(domain)))
    return isnull(domain) | ifnull(matches_domain, lit(False))


def is_fetchable(url: Column) -> Column:
    """Check whether the URL scheme is HTTP or HTTPS, ignoring case."""
    return url.rlike(r"\A(?i:https?)://")


def without_fragment(url: Column | str) -> Column:
    """Strip the URL fragment, starting at the first `#`."""
    return substring_index(url, "#", 1)


def canonical_url(url: Column | str) -> Column:
    """Canonicalise a URL by removing its fragment and sorting its query parameters."""
    parts = split(without_fragment(url), r"\?", 2)
    query_params = sort_array(array_remove(split(get(parts, 1), "&"), ""))
    return concat_ws("?", get(parts, 0), null_if_empty(array_join(query_params, "&")))


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved_segments = aggregate(
        segments, expr("cast(array() AS array<string>)"), apply_segment
    )
    return concat(origin, array_join(resolved_segments, "/"), suffix)


def absolute_url(
    link: Column, base: Column | str, keep_absolute: bool = False
) -> Column:
    """Resolve a link against `base` per RFC 3986. With `keep_absolute`, links with a scheme keep their dot segments."""
    origin = regexp_extract(base, _URL_PARTS, 1)
    base_dir = regexp_replace(
        regexp_extract(base, _URL_PARTS, 2), r"/[^/]*\z|\A\z", "/"
    )
    prefix = (
        when(link.rlike(_SCHEME), "")
        .when(link.startswith("//"), regexp_extract(base, _SCHEME, 0))
        .when(link.startswith("/"), origin)
        .otherwise(concat(origin, base_dir))
    )
    full_url = concat(prefix, link)
    # Fast path: check the two most common forms first, since they need few or no regular expressions.
    no_dot_segments = ~link.contains("/.")
    is_root_relative = link.startswith("/") & ~link.startswith("//")
    return (
        when(link.startswith("https://") & no_dot_segments, link)
        .when(
            is_root_relative & no_dot_segments & ~contains(base, lit("/.")),
            concat(origin, link),
        )
        .when(lit(keep_absolute) & link.rlike(_SCHEME), link)
        .when(link.rlike(r"\A(?:#|\z)"), concat(without_fragment(base), link))
        .when(link.startswith("?"), concat(regexp_extract(base, r"\A[^?#]*", 0), link))
        .when(full_url.contains("/."), _remove_dot_segments(full_url))
        .otherwise(full_url)
    )


def resolve_link(link: str, base: str) -> str:
    """Resolve a link like `absolute_url` in pure Python, for tasks that follow links before returning them to Spark."""
    origin, path, suffix = re.match(_URL_PARTS, base).groups()
    if link[:1] in ("", "#", "?"):
        return (
            origin
            + path
            + ("" if link.startswith("?") else suffix.partition("#")[0])
            + link
        )
    if link.startswith("//"):
        link = "".join(re.findall(_SCHEME, base)) + link
    elif not re.match(_SCHEME, link):
        link = (
            origin
            + ("" if link.startswith("/") else re.sub(r"/[^/]*\Z|\A\Z", "/", path))
            + link
        )
    if "/." not in link:
        return link
    origin, path, suffix = re.match(_URL_PARTS, link).groups()
    resolved_segments = []
    for segment in (path + "/" if path.endswith(("/.", "/..")) else path).split("/"):
        if segment == "..":
            resolved_segments = resolved_segments[:-1] or resolved_segments
        elif segment != ".":
            resolved_segments.append(segment)
    return origin + "/".join(resolved_segments) + suffix


def absolute_urls(
    links: Column | str, base: Column | str, keep_absolute: bool = False
) -> Column:
    """Resolve an array of links in order, dropping blanks and unescaping JSON-escaped slashes."""
    cleaned = transform(
        links, lambda link: replace(clean_text(link), lit("\\/"), lit("/"))
    )
    return F.filter(
        transform(cleaned, lambda link: absolute_url(link, base, keep_absolute)),
        isnotnull,
    )


def style_url(style: Column | str) -> Column:
    """Extract the unquoted link from the first `url(...)` of an inline style; empty if there is none."""
    return regexp_extract(style, r"""(?s)url\(\s*(["']?)(.*?)\1\s*\)""", 2)


def serialize_photos(photos: Column | str) -> Column:
    """Join photo URLs into a delimited string for export; empty for an empty or null array."""
    return concat_ws(PHOTO_SEPARATOR, photos)


def page_number(url: Column | str, parameter: str) -> Column:
    """Return the first number after `parameter=` in the URL, or null."""
    return regexp_extract(url, rf"\Q{parameter}\E=([0-9]+)", 1).try_cast("bigint")


def with_page_number(url: Column | str, parameter: str, number: Column) -> Column:
    """Replace the first number after `parameter=`, leaving the rest of the URL unchanged."""
    pattern = lit(rf"(?s)\A(?<before>.*?\Q{parameter}\E=)[0-9]+")
    return regexp_replace(url, pattern, concat(lit("${before}"), number.cast("string")))
