"""URL rules of the listing site."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and authority of an absolute URL: its origin.
ORIGIN_PATTERN = r"^[A-Za-z]+://[^/?#]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def page_origin(url: Column | str) -> Column:
    """Origin (scheme://host[:port]) of a page URL; '' when the URL has none."""
    return F.regexp_extract(_col(url), ORIGIN_PATTERN, 0)


def normalize_href(href: Column | str, base: Column | str) -> Column:
    """Absolute download URL of an href, by the listing site's fixed rule.

    * An href starting with a backslash has every backslash turned into '/',
      loses one leading '/', and is appended to ``base`` + '/'.
    * An href starting with the lower-case text 'http' is kept as it is.
    * Anything else is appended to ``base`` + '/'.

    Nothing is trimmed, decoded or resolved: '/a' gives base + '//a'.
    """
    h = _col(href)
    b = _col(base)
    slashed = F.translate(h, "\\", "/")
    return (
        F.when(h.startswith("\\"), F.concat(b, F.lit("/"), F.substring(slashed, 2, 1 << 30)))
        .when(h.startswith("http"), h)
        .otherwise(F.concat(b, F.lit("/"), h))
    )


def url_host(url: Column | str) -> Column:
    """Host of a URL: text after the first '://' up to the next '/', '?' or '#',
    lower-cased, port kept; '' when the URL has no '://'."""
    u = _col(url)
    return F.lower(F.regexp_extract(u, r"://([^/?#]*)", 1))
