"""Text folding, cleaning and display expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin-1 letters (plus the upper-case form of y-diaeresis) and their ASCII letters,
# position by position; the ordinal indicators fold to their letters.
ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÐðÑñÒÓÔÕÖØòóôõöøÙÚÛÜùúûüÝýÿŸºª"
UNACCENTED = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiDdNnOOOOOOooooooUUUUuuuuYyyYoa"
# Letters that fold to two ASCII letters.
LIGATURES = {"ß": "ss", "æ": "ae", "Æ": "AE", "þ": "th", "Þ": "TH"}

# A markup tag that starts and ends on one line, matched as short as possible.
TAG_PATTERN = r"<[^\n]*?>"
WORD_PATTERN = r"[a-z]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: Column | str) -> Column:
    """Transliterate the Latin-1 letters to ASCII (á→a, Ç→C, º→o, ß→ss)."""
    out = F.translate(_col(c), ACCENTED, UNACCENTED)
    for letter, ascii_form in LIGATURES.items():
        out = F.replace(out, F.lit(letter), F.lit(ascii_form))
    return out


def word_tokens(c: Column | str) -> Column:
    """The words of a text after lower-casing, folding and dropping one-line tags.

    Every character other than a-z separates words, so punctuation, digits and
    the parts of a URL all become separators.
    """
    folded = fold_accents(F.lower(_col(c)))
    untagged = F.regexp_replace(folded, TAG_PATTERN, "")
    return F.regexp_extract_all(untagged, F.lit(WORD_PATTERN), 0)


def clean_text(c: Column | str) -> Column:
    """Lower-case ASCII words joined by single spaces; null stays null, no letters gives ''."""
    return F.when(_col(c).isNotNull(), F.array_join(word_tokens(c), " "))


def place_label(city: Column | str, state: Column | str, country: Column | str) -> Column:
    """``city - state - country`` with a missing part as empty text; both separators stay."""
    return F.concat(
        F.coalesce(_col(city), F.lit("")), F.lit(" - "),
        F.coalesce(_col(state), F.lit("")), F.lit(" - "),
        F.coalesce(_col(country), F.lit("")),
    )


def format_date(c: Column | str) -> Column:
    """Day-first date text, ``dd/MM/yyyy``."""
    return F.date_format(_col(c), "dd/MM/yyyy")


def format_timestamp(c: Column | str) -> Column:
    """Day-first time stamp on a 12-hour clock without AM/PM (15:04 → 03:04:00)."""
    return F.date_format(_col(c), "dd/MM/yyyy hh:mm:ss")


def money(c: Column | str) -> Column:
    """An amount as an exact decimal, so sums do not depend on partition order."""
    return _col(c).cast("decimal(38,10)")


def money_round(c: Column | str) -> Column:
    """Round a decimal amount to cents, half away from zero."""
    return F.round(_col(c).cast("decimal(38,10)"), 2).cast("decimal(38,2)")
