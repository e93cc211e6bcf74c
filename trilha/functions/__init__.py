"""Column expressions: parsers for the raw export formats, codes, text and display formats.

Everything here builds a native Spark ``Column`` so that it runs inside whole-stage
code generation; nothing calls back into Python per row.
"""

from trilha.functions.parsing import (
    AMOUNT_PATTERN,
    DATE_PATTERN,
    INT_PATTERN,
    TIME_PATTERN,
    amount_ok,
    date_ok,
    day_first_date,
    decimal_comma,
    enum_code,
    flag,
    int_ok,
    issue_timestamp,
    parse_int,
    payment_type_code,
    status_code,
    timestamp_ok,
)
from trilha.functions.text import (
    clean_text,
    fold_accents,
    format_date,
    format_timestamp,
    money,
    money_round,
    place_label,
    word_tokens,
)

__all__ = [
    "AMOUNT_PATTERN", "DATE_PATTERN", "INT_PATTERN", "TIME_PATTERN",
    "amount_ok", "date_ok", "day_first_date", "decimal_comma", "enum_code", "flag", "int_ok",
    "issue_timestamp", "parse_int", "payment_type_code", "status_code", "timestamp_ok",
    "clean_text", "fold_accents", "format_date", "format_timestamp", "money", "money_round",
    "place_label", "word_tokens",
]
