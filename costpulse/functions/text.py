"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, in code point order:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space (U+2000-U+200A),
# line separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    ``trim`` only removes the ASCII space, so a tab or a no-break space would
    survive it. ``btrim`` with the full White_Space set is a plain character scan,
    cheaper than a regular expression. NULL stays NULL.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.btrim(x, F.lit(UNICODE_WHITE_SPACE))
