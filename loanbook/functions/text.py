"""Text functions that Spark lacks in the exact form the rules need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which a word starts: whitespace and ASCII punctuation except
# the apostrophe, the backtick and '='.
_WORD_BREAK_CLASS = r"""[\s!"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~]"""
# Split after every word break, keeping the break with the piece before it.
_SPLIT_AFTER_BREAK = f"(?<={_WORD_BREAK_CLASS})"


def title_case(text: Column) -> Column:
    """Lower-case, then upper-case each letter at the start or after a word break.

    'VICE-PRESIDENT' gives 'Vice-President'; "o'NEIL's aide" gives "O'neil's Aide".
    Spark's ``initcap`` only breaks words at spaces, so the string is split after
    every break and the first character of each piece is upper-cased. NULL stays NULL.
    """
    pieces = F.split(F.lower(text), _SPLIT_AFTER_BREAK, -1)
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, "")
