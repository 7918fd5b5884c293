"""Column expressions for parsing and normalizing URLs and extracting canonical and redirect links from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking parameters identify the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)=|^$"
# Also match comments and scripts so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = (
    r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*\shref\s*=\s*["']?\s*([^\s"']+)"""
)
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^\s"']+)"""


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_idx), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def address_of(url: Column) -> Column:
    """Normalize a URL to a key shared by all equivalent URLs. Return null if it has no host.

    Strips the scheme, user info, default port, trailing dot and slash, fragment and tracking parameters, and sorts the
    remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^.*@|\.?(:80|:443)?\z", "")
    parameters = F.array_sort(
        F.filter(
            F.split(_extract_url_part(url, 3), "&"),
            lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    normalized_url = F.concat(
        host,
        F.rtrim(extract_path(url), F.lit("/")),
        F.lit("?"),
        F.array_join(parameters, "&"),
    )
    return F.when(_extract_url_part(url, 1) != "", normalized_url)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL. Only leading dot segments are resolved."""
    origin, path = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0), extract_path(base)
    dot_prefix = F.regexp_extract(link, r"^(?:\.\.?/)*+", 0)
    segments = F.split(path, "/")
    directory = F.slice(
        segments,
        1,
        F.greatest(
            F.size(segments) - 1 - F.regexp_count(dot_prefix, F.lit(r"\.\./")), F.lit(1)
        ),
    )
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.substring_index(base, "//", 1), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, path, link))
        .when(link.startswith("#") | (link == ""), base)
        .otherwise(
            F.concat(
                origin,
                F.array_join(directory, "/"),
                F.lit("/"),
                F.substr(link, F.length(dot_prefix) + 1),
            )
        )
    )


def alias_links(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        link = F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return F.replace(link, F.lit("&amp;"), F.lit("&"))

    return F.array_remove(
        F.transform(
            F.regexp_extract_all(html, F.lit(_HTML_TAG_PATTERN), 1), extract_target
        ),
        "",
    )
