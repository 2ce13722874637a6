"""Column expressions over comment text and fields (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: ASCII white space, as Java's \s.
_WS = r"[ \t\n\x0B\f\r]"


def strip_ws(c: Column) -> Column:
    """Remove surrounding ASCII white space (anchored with \\A and \\z)."""
    return F.regexp_replace(c, rf"\A{_WS}+|{_WS}+\z", "")


def community(subreddit: Column) -> Column:
    """Canonical community name: trimmed, lower case, no leading ``r/``.

    Null or empty gives null, so such comments form a group of their own.
    """
    name = F.regexp_replace(F.lower(strip_ws(subreddit)), r"\Ar/", "")
    return F.when(name == "", F.lit(None).cast("string")).otherwise(name)


def strict_long(text: Column) -> Column:
    """Parse trimmed decimal digits with an optional sign as a 64-bit integer.

    Anything else, including overflow, gives null.
    """
    t = strip_ws(text)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("long"))


def integer_score(score: Column) -> Column:
    """A vote score counts only when it is an optional minus and digits."""
    t = strip_ws(score)
    return F.when(t.rlike(r"\A-?[0-9]+\z"), t.try_cast("long"))
