"""Text cleaning: whitespace stripping and title casing, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: tab, newline, vertical tab, form feed,
# carriage return, the four information separators (0x1C-0x1F), space, next line (0x85),
# no-break space (0xA0), ogham space mark, the en quad to hair space run (0x2000-0x200A),
# line and paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A run of letters or a run of anything else; title casing treats each letter run as a word.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def strip_ws(col: Column | str) -> Column:
    """Strip surrounding white space (tabs and no-break spaces included); null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITESPACE_CHARS))


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``initcap`` only starts a word after a space, so ``o'neil x-ray`` would become
    ``O'neil X-ray``; splitting into letter runs first gives ``O'Neil X-Ray``.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def clean_label(col: Column | str) -> Column:
    """Stripped and title-cased label, the cleaned form reports may show."""
    return title_case(strip_ws(col))
