"""Staging paths and lake keys of ledger files."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_safe_name(name: Column | str) -> Column:
    """True when a file name can be used as one path component: it contains no
    '/' and no NUL character and is neither '.' nor '..'.  NULL for NULL."""
    n = _col(name)
    return ~(n.contains("/") | n.contains("\x00") | n.isin(".", ".."))


def staging_path(name: Column | str, staging_root: str) -> Column:
    """Staging location ``staging_root/name``; NULL for an unsafe name, which is
    never fetched or written."""
    n = _col(name)
    root = staging_root.rstrip("/")
    return F.when(is_safe_name(n), F.concat(F.lit(root + "/"), n))


def object_key(name: Column | str, key_prefix: Column | str) -> Column:
    """Flat lake key ``key_prefix/name``, with no escaping or date partition."""
    prefix = F.lit(key_prefix) if isinstance(key_prefix, str) else key_prefix
    return F.concat(prefix, F.lit("/"), _col(name))
