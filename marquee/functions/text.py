"""Text column expressions: id trimming and raw-line field splitting.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from ids and raw fields: space and tab only.  A no-break
# space (U+00A0) or any other white space is part of the value.
BLANKS = " \t"

# A field of a separated vote line is either enclosed in double quotes (a
# doubled quote inside stands for one quote; separators allowed), with optional
# blanks around the quotes, or a run of characters with no separator and no quote.
def quoted_field(sep: str = ",") -> str:
    """Regex for a double-quoted field, blanks (other than ``sep``) around it."""
    b = "".join(_escape(c) for c in BLANKS if c != sep)
    return rf'[{b}]*"(?:[^"]|"")*"[{b}]*'


def field_pattern(sep: str = ",") -> str:
    """Regex for one field of a line separated by ``sep``."""
    s = _escape(sep)
    return rf'{quoted_field(sep)}|[^{s}"]*'


def exact_fields_pattern(n: int, sep: str = ",") -> str:
    """Regex matching a whole line of exactly ``n`` fields, one group per field."""
    f = field_pattern(sep)
    s = _escape(sep)
    return "^" + s.join([f"({f})"] * n) + "$"


def leading_fields_pattern(n: int, sep: str = ",") -> str:
    """Regex capturing the first ``n`` fields of a line of any length.

    Fields that are absent capture nothing; anything after the ``n``-th field
    is ignored.  Used by the lenient reader.
    """
    s = _escape(sep)
    f = rf'{quoted_field(sep)}|[^{s}]*'
    rest = "".join(f"(?:{s}({f}))?" for _ in range(n - 1))
    return f"^({f}){rest}(?:{s}.*)?$"


def _escape(sep: str) -> str:
    return {"\t": r"\t", " ": " ", "|": r"\|", ".": r"\.", "^": r"\^",
            "-": r"\-", "\\": r"\\", "]": r"\]"}.get(sep, sep)


def trim_blanks(c: Column | str, blanks: str = BLANKS) -> Column:
    """Trim spaces and tabs (only those) at both ends."""
    return F.trim(_col(c), F.lit(blanks))


def strip_one_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return (a CRLF file read as LF lines)."""
    col = _col(c)
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def unquote(c: Column | str, blanks: str = BLANKS) -> Column:
    """Remove enclosing double quotes and undouble inner quotes.

    The value is first trimmed of blanks; a value that is not enclosed in
    quotes is returned trimmed.  The unquoted text is trimmed again.
    """
    t = trim_blanks(c, blanks)
    inner = F.regexp_replace(F.regexp_extract(t, r'^"([\s\S]*)"$', 1), '""', '"')
    return F.when(t.rlike(r'^"[\s\S]*"$'), trim_blanks(inner, blanks)).otherwise(t)


def unquote_exact(c: Column | str) -> Column:
    """Remove enclosing quotes but keep the surrounding text exactly as written."""
    col = _col(c)
    inner = F.regexp_replace(F.regexp_extract(col, r'^[ \t]*"([\s\S]*)"[ \t]*$', 1), '""', '"')
    return F.when(col.rlike(r'^[ \t]*".*"[ \t]*$'), inner).otherwise(col)


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
