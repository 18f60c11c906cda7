"""Turning anchor text into file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() treats as white space, in code point
# order: U+0009..U+000D, U+001C..U+0020, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Spark's trim() removes only the space, so the set is passed explicitly.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_text(text: Column | str) -> Column:
    """Strip white space from both ends of ``text``; inner white space, case and
    accents stay.  NULL stays NULL; white space only gives ''."""
    col = F.col(text) if isinstance(text, str) else text
    return F.btrim(col, F.lit(WHITESPACE))
