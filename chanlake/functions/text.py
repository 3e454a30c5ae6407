"""Text columns: cleaned text, normal forms, substring flags and keyword patterns."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# One white-space character of any script, no-break spaces included.
WHITE_SPACE = r"[\s\x{85}\p{Z}]"
# Characters without width that messages carry between letters.
ZERO_WIDTH = r"[\x{200B}\x{200C}\x{200D}\x{FEFF}]"


def composed(text) -> Column:
    """The text in Unicode normal form C; NULL stays NULL.

    Spark has no such function, so texts pass pandas in batches, but only those with a character from U+0300 on:
    no earlier one ever changes.
    """

    def compose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    may_change = F.when(_col(text).rlike(r"[^\x{0}-\x{2FF}]"), _col(text))
    return F.coalesce(F.pandas_udf(compose, "string")(may_change), _col(text))


def ascii_lower(text) -> Column:
    """The text with A-Z in lower case and every other character kept."""
    return F.translate(_col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def clean_text(text) -> Column:
    """The text with NULL as ''. Nothing is trimmed, case-folded or normalized."""
    return F.coalesce(_col(text), F.lit(""))


def text_flags(text) -> dict[str, Column]:
    """Substring flags of a text (NULL as ''); never NULL.

    has_url: contains 'http' in any ASCII case ('HTTPS://' counts, 'www.x' does not);
    has_hashtag: contains '#' ('C#' counts); has_mention: contains '@' (an e-mail counts).
    """
    t = clean_text(text)
    return {
        "has_url": F.lower(t).contains("http"),
        "has_hashtag": t.contains("#"),
        "has_mention": t.contains("@"),
    }


def like_pattern(query: str) -> str:
    """The SQL LIKE pattern '%' + query + '%' for a user query.

    '%' and '_' stay wildcards. A backslash escapes the next character of the
    whole pattern: before '%', '_' or a backslash that character is literal;
    before any other character the backslash is dropped (the character stands
    for itself); a trailing backslash escapes the closing '%'.
    """
    full = "%" + query + "%"
    out = []
    i = 0
    while i < len(full):
        ch = full[i]
        if ch == "\\" and i + 1 < len(full):
            nxt = full[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def keyword_match(text, query: str, literal: bool = False) -> Column:
    """Case-insensitive match of a text against a user query.

    By default the query is a LIKE pattern inside '%...%' ('%' any run, '_' one
    code point), compared after lower-casing both sides. With ``literal`` every
    character stands for itself. NULL text never matches (the result is false).
    """
    t = _col(text)
    if literal:
        matched = F.lower(t).contains(F.lower(F.lit(query)))
    else:
        matched = t.ilike(like_pattern(query))
    return F.coalesce(matched, F.lit(False))
