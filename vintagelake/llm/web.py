"""What a page's address and markup say, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and user, then the host (1), its port (2), the path (3) and the query (4).
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?"
    r"(\[[^\]/]*\]|[^/:?#]*)(?::([0-9]*))?([^?#]*)(?:\?([^#]*))?"
)
# The last two labels of a host, or three under a registry's own level such as ``co.uk``.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([A-Za-z-]+)"""
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


def extract_host(address: Column) -> Column:
    """The host of a URL or bare name, in lower case; empty if there is none."""
    host = F.lower(F.regexp_extract(address.cast("string"), _URL_PATTERN, 1))
    return F.coalesce(F.btrim(host, F.lit(". ")), F.lit(""))


def extract_domain(host: Column) -> Column:
    """The registered domain of a host; the host itself if it has one label."""
    return F.coalesce(
        F.nullif(F.regexp_extract(host, _DOMAIN_PATTERN, 1), F.lit("")), host
    )


def extract_tld(host: Column) -> Column:
    """The last of several labels of a host; empty if it has only one."""
    return F.regexp_extract(host, r"\.([^.]+)$", 1)


def url_key(url: Column) -> Column:
    """A key under which the spellings of an address are equal, and a site's pages sort together.

    ``https://www.Example.org/A/?b=2&a=1#top`` has ``org,example)/a?a=1&b=2``. A null has ``)/``.
    """
    url = F.lower(F.coalesce(url, F.lit("")))
    port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, part) for part in (2, 3, 4)
    )
    labels = F.split(F.regexp_replace(extract_host(url), r"^www[0-9]*\.", ""), r"\.")
    arguments = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), arguments)),
    )


def extract_html_lang(html: Column) -> Column:
    """The language tag on the page's ``html`` element; null if it has none."""
    return F.nullif(F.regexp_extract(html, _HTML_LANG_PATTERN, 1), F.lit(""))


def extract_visible_text(html: Column) -> Column:
    """The page without its tags, comments, scripts, styles and character references."""
    return F.regexp_replace(html, _MARKUP_PATTERN, " ")
