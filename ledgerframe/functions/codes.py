"""Security codes and statement types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerframe.schema import STATEMENTS

# The Unicode white-space characters, for trimming without a regular expression:
# tab to carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove all white space at both ends; null stays null."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalize_code(c: Column | str) -> Column:
    """Five-digit security code.

    The code is trimmed; one to four ASCII digits are left-padded with zeros to
    five; longer or non-numeric codes stay as trimmed (``123456``, ``700.0``);
    null stays null. Applying it twice changes nothing.
    """
    t = F.btrim(_col(c), F.lit(WHITE_SPACE))
    short = F.length(t).between(1, 4) & (F.translate(t, "0123456789", "") == "")
    return F.when(short, F.lpad(t, 5, "0")).otherwise(t)


def statement_of(file_name: Column | str) -> Column:
    """Statement type of a fact file: its name up to the first ``_`` (the whole name without one)."""
    return F.substring_index(_col(file_name), "_", 1)


def known_statement(statement: Column | str) -> Column:
    """True for the four statement types the engine publishes."""
    return _col(statement).isin(*STATEMENTS)
