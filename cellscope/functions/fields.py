"""Column expressions for positional, delimited text records.

All helpers return Spark ``Column`` objects built from built-in functions, so
they run inside whole-stage code generation and never call Python per row.

Catalyst inlines derived columns into every filter it pushes down, so parsing
expressions are evaluated more than once per row; they are kept cheap: a
field is cut out with ``substring_index`` up to its position (a long tail is
never split), and the field count comes from string lengths.  Given a column
name, a helper builds its expression as one SQL text (one call into the JVM);
given a ``Column``, it builds it node by node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the log formats, as regular expressions.
PIPE = r"\|"
TAB = "\t"


class Sql(str):
    """SQL expression text, composed as text and turned into one ``Column`` at the end.

    Building an expression through ``F.expr`` costs one call into the JVM,
    where the same expression built node by node from ``Column`` objects
    costs one call per node; plan construction of the parsing steps is
    dominated by those calls.
    """


def _col(c: Column | str) -> Column:
    if isinstance(c, Sql):
        return F.expr(c)
    return F.col(c) if isinstance(c, str) else c


def sql_text(c: Column | str) -> str | None:
    """SQL text of a column name or ``Sql`` value; None for a ``Column``."""
    if isinstance(c, Sql):
        return f"({c})"
    if isinstance(c, str):
        return "`" + c.replace("`", "``") + "`"
    return None


def sql_literal(s: str) -> str:
    """A Spark SQL string literal for ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


_REGEX_META = set(".^$*+?()[]{}|\\")


def literal_separator(sep: str) -> str | None:
    """The single character a separator regex stands for, or None for a real pattern."""
    if len(sep) == 1 and sep not in _REGEX_META:
        return sep
    if len(sep) == 2 and sep[0] == "\\":
        if sep[1] == "t":
            return "\t"
        if not sep[1].isalnum():
            return sep[1]
    return None


def split_all(line: Column | str, sep: str) -> Column:
    """Every piece between separators, trailing empty pieces included."""
    return F.split(_col(line), sep, -1)


def java_width(line: Column | str, sep: str) -> Column:
    """Number of fields of a Java ``String.split``: trailing empty pieces dropped.

    An empty line has one (empty) field and a line made only of separators
    has none.  For a one-character separator the count is taken from string
    lengths (trailing separators trimmed, remaining separators counted), with
    no regular expression and no array; otherwise the regex is applied.
    (``\\z`` is the true end of input in Java regex, where ``$`` would also
    match before a final line terminator.)
    """
    ch = literal_separator(sep)
    ref = sql_text(line)
    if ch is not None and ref is not None:
        q = sql_literal(ch)
        t = f"trim(TRAILING {q} FROM {ref})"
        return F.expr(f"CASE WHEN {ref} = '' THEN 1 WHEN {t} = '' THEN 0 "
                      f"ELSE length({t}) - length(replace({t}, {q}, '')) + 1 END")
    line = _col(line)
    if ch is not None:
        trimmed = F.rtrim(line, F.lit(ch))
        seps = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(ch), F.lit("")))
        return (F.when(line == "", F.lit(1)).when(trimmed == "", F.lit(0))
                .otherwise(seps + 1))
    kept = F.size(F.split(F.regexp_replace(line, f"(?:{sep})+\\z", ""), sep, -1))
    return kept - line.rlike(f"^(?:{sep})+\\z").cast("int")


def field_of(line: Column | str, sep: str, i: int) -> Column:
    """0-based field ``i`` of a line, read without splitting the whole line.

    For a one-character separator this is two ``substring_index`` calls that
    scan only up to the field, which matters for lines with long tails.  It
    equals the Java field whenever the line has more than ``i`` fields;
    callers check the width first.
    """
    ch = literal_separator(sep)
    ref = sql_text(line)
    if ch is not None and ref is not None:
        return F.expr(field_sql(line, sep, i))
    line = _col(line)
    if ch is None:
        return F.get(split_all(line, sep), i)
    return F.substring_index(F.substring_index(line, ch, i + 1), ch, -1)


def field_sql(line: str, sep: str, i: int) -> Sql:
    """SQL text of ``field_of`` for a column name and a one-character separator."""
    q = sql_literal(literal_separator(sep))
    return Sql(f"substring_index(substring_index({sql_text(line)}, {q}, {i + 1}), {q}, -1)")


def split_fields(line: Column | str, sep: str) -> Column:
    """The fields of a Java ``String.split`` of ``line`` on the regex ``sep``."""
    return F.slice(split_all(line, sep), 1, java_width(line, sep))


def field(fields: Column | str, i: int) -> Column:
    """0-based field ``i`` of an array, or null when it is shorter."""
    return F.get(_col(fields), i)


def width(fields: Column | str) -> Column:
    """Number of elements of a split record."""
    return F.size(_col(fields))


def is_ascii_digits(c: Column | str, n: int | None = None) -> Column:
    """True when the text is ASCII digits only (exactly ``n`` of them if given)."""
    pattern = r"^[0-9]+\z" if n is None else f"^[0-9]{{{n}}}\\z"
    ref = sql_text(c)
    if ref is not None:
        return F.expr(f"{ref} RLIKE {sql_literal(pattern)}")
    return _col(c).rlike(pattern)


def strict_int(c: Column | str, bits: int = 32, plus_sign: bool = True) -> Column:
    """Parse an integer written as an optional sign and ASCII digits only.

    Returns null for anything else (spaces, decimals, exponents, full-width
    digits) and for values outside the 32- or 64-bit range.  With
    ``plus_sign=False`` only a leading ``-`` is accepted.
    """
    sign = "[+-]?" if plus_sign else "-?"
    pattern = f"^({sign}[0-9]+)\\z"
    target = "bigint" if bits == 64 else "int"
    ref = sql_text(c)
    if ref is not None:
        return F.expr(f"try_cast(regexp_extract({ref}, {sql_literal(pattern)}, 1) AS {target})")
    return F.regexp_extract(_col(c), pattern, 1).try_cast(target)


def strict_date(c: Column | str, fmt: str) -> Column:
    """Parse a calendar date of fixed width; invalid dates give null.

    ``fmt`` is ``yyyyMMdd`` or ``yyyy-MM-dd``; the text must have exactly the
    format's digits and dashes, and the date must exist.
    """
    pattern = {"yyyyMMdd": r"^([0-9]{8})\z", "yyyy-MM-dd": r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\z"}[fmt]
    ref = sql_text(c)
    if ref is not None:
        return F.expr(f"try_to_date(regexp_extract({ref}, {sql_literal(pattern)}, 1), {sql_literal(fmt)})")
    return F.try_to_date(F.regexp_extract(_col(c), pattern, 1), fmt)


def directory_day(path: Column | str) -> Column:
    """Date of the ``yyyy/MM/dd`` directory a file sits in, or null.

    A cast reads a date faster than a format does.
    """
    pattern = r"([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*\z"
    ref = sql_text(path)
    if ref is not None:
        return F.expr(f"try_cast(replace(regexp_extract({ref}, {sql_literal(pattern)}, 1), '/', '-') AS DATE)")
    return F.replace(F.regexp_extract(_col(path), pattern, 1), F.lit("/"), F.lit("-")).try_cast("date")


def join_key(*cols: Column | str, sep: str = "_") -> Column:
    """Exact text key made of several fields joined by ``sep`` (nulls stay null)."""
    parts = []
    for c in cols:
        parts += [_col(c), F.lit(sep)]
    return F.concat(*parts[:-1])


def split_first(c: Column | str, sep: str = "_") -> tuple[Column, Column]:
    """The text before and after the first ``sep`` (the whole text and empty without one)."""
    c = _col(c)
    return (F.substring_index(c, sep, 1),
            F.regexp_extract(c, f"(?s)^[^{sep}]*{sep}(.*)\\z", 1))
