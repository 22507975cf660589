"""Text columns: keyed lines, tokens and character clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a word by the word counts.
EDGE_PUNCTUATION = ".,;:?!()"
# ASCII punctuation except the double quote, trimmed by the top-words report.
ASCII_PUNCTUATION_NO_DQUOTE = "!#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Characters deleted anywhere before counting distinct words of a record.
DISTINCT_WORDS_DELETE = ",.;?!-"

# A token is a maximal run of characters other than space, tab, LF, CR, FF, VT.
TOKEN_PATTERN = r"[^ \t\n\r\f\u000b]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_ref(line) -> Column:
    """Label of a keyed line: everything before the first tab (the whole
    line when there is no tab)."""
    return F.substring_index(_col(line), "\t", 1)


def keyed_text(line) -> Column:
    """Body of a keyed line: between the first and second tab, or to the end
    when there is no second tab; null when the line has no tab."""
    line = _col(line)
    pos = F.instr(line, "\t")
    rest = F.substring(line, pos + 1, 2147483647)
    return F.when(pos > 0, F.substring_index(rest, "\t", 1))


def tokens(c) -> Column:
    """Array of white-space separated tokens; never holds an empty token."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def strip_chars(c, chars: str) -> Column:
    """Trim a set of characters from both ends only."""
    return F.btrim(_col(c), F.lit(chars))


def delete_chars(c, chars: str) -> Column:
    """Delete every occurrence of the given characters."""
    return F.translate(_col(c), chars, "")


def squeeze_spaces(c) -> Column:
    """Collapse runs of blanks into one."""
    return F.regexp_replace(_col(c), " +", " ")
