"""Date expressions of the vacancy rules, all built from Spark's own functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from towerlens.config import DEFAULT_VACANCY_DATE, LOOKBACK_MONTHS, NULL_TOKENS, REPORT_DATE_PATTERN

ColumnOrDate = Column | dt.date | str


def _date_col(value: ColumnOrDate) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def lookback_cutoff(as_of: ColumnOrDate, months: int = LOOKBACK_MONTHS) -> Column:
    """``as_of`` minus ``months`` calendar months, clamped to the end of a shorter month.

    2024-08-31 gives 2023-02-28 and 2024-09-13 gives 2023-03-13.
    """
    return F.add_months(_date_col(as_of), -months)


def cutoff_timestamp(as_of: ColumnOrDate, months: int = LOOKBACK_MONTHS) -> Column:
    """The lookback cutoff at midnight, for strict ``>`` comparisons with timestamps."""
    return lookback_cutoff(as_of, months).cast("timestamp_ntz")


def after_cutoff(ts: Column, as_of: ColumnOrDate, months: int = LOOKBACK_MONTHS) -> Column:
    """True when ``ts`` lies strictly after the cutoff midnight; null never does.

    Time of day counts: 09:00 on the cutoff day is after it, 00:00 is not.
    """
    return F.coalesce(ts.cast("timestamp_ntz") > cutoff_timestamp(as_of, months), F.lit(False))


# Created-date layouts of the decommission feed, tried in this order: month first.
# Each regex captures year, month, day and optionally hour, minute, second.
_DATE_LAYOUTS: tuple[tuple[str, tuple[int, int, int, int | None, int | None, int | None]], ...] = (
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", (3, 1, 2, None, None, None)),  # M/d/yyyy
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", (1, 2, 3, None, None, None)),  # yyyy-MM-dd
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z", (3, 1, 2, 4, 5, None)),  # MM/dd/yyyy HH:mm
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z", (1, 2, 3, 4, 5, 6)),  # yyyy-MM-dd HH:mm:ss
)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _layout_sql(name: str, pattern: str, groups: tuple) -> str:
    def part(idx: int | None) -> str:
        if idx is None:
            return "0"
        return f"CAST(regexp_extract({name}, {_sql_text(pattern)}, {idx}) AS INT)"

    args = ", ".join(part(g) for g in groups)
    return f"CASE WHEN {name} RLIKE {_sql_text(pattern)} THEN try_make_timestamp_ntz({args}) END"


def is_null_token(text: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True for null text or text exactly equal to a null token (``text`` a column or its name)."""
    if isinstance(text, str):
        name = _sql_name(text)
        listed = ", ".join(_sql_text(t) for t in tokens)
        return F.expr(f"({name} IS NULL OR {name} IN ({listed}))")
    return text.isNull() | text.isin(*tokens)


def try_parse_mixed_timestamp(text: Column | str) -> Column:
    """Parse month-first mixed-format text; null when no layout fits or the date is impossible.

    ``text`` is a column name (one SQL expression) or a Column.
    """
    if isinstance(text, str):
        name = _sql_name(text)
        return F.expr("coalesce(" + ", ".join(_layout_sql(name, p, g) for p, g in _DATE_LAYOUTS) + ")")
    raise TypeError("try_parse_mixed_timestamp takes the column name")


def parse_mixed_timestamp(text: str, tokens: tuple[str, ...] = NULL_TOKENS, label: str = "created_date") -> Column:
    """Parse the named mixed-format text column; null or a null token gives null, anything
    unreadable fails the job."""
    parsed = try_parse_mixed_timestamp(text)
    return (
        F.when(is_null_token(text, tokens), F.lit(None).cast("timestamp_ntz"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"unreadable {label}: '"), F.col(text), F.lit("'"))).cast("timestamp_ntz"))
    )


def vacancy_date(
    status_after_lease: Column,
    termination: Column,
    date_start: Column,
    notice_date: Column,
    default: dt.date = DEFAULT_VACANCY_DATE,
) -> Column:
    """Date a site became vacant: the last termination after a lease, else start, notice or default."""
    return F.when(status_after_lease, F.to_date(termination)).otherwise(
        F.coalesce(F.to_date(date_start), F.to_date(notice_date), F.lit(default))
    )


def vacancy_days(vacant_since: Column, as_of: ColumnOrDate) -> Column:
    """Days from ``vacant_since`` to ``as_of``; negative for a later vacancy date."""
    return F.datediff(_date_col(as_of), vacant_since).cast("bigint")


def vacancy_months(days: Column) -> Column:
    """Vacancy days / 30, truncated toward zero (not calendar months)."""
    return _truncate(days, 30)


def vacancy_years(days: Column) -> Column:
    """Vacancy days / 365, truncated toward zero."""
    return _truncate(days, 365)


def _truncate(days: Column, divisor: int) -> Column:
    days = days.cast("bigint")
    quotient = F.floor(F.abs(days) / F.lit(divisor)).cast("bigint")
    return F.when(days < 0, -quotient).otherwise(quotient)


def format_report_date(value: Column, pattern: str = REPORT_DATE_PATTERN) -> Column:
    """Render a date as report text, MM/dd/yyyy by default; null stays null."""
    return F.date_format(F.to_date(value), pattern)


def date_stamps(day: Column) -> dict[str, Column]:
    """Run-date stamps for export, output and report names."""
    return {
        "stamp_compact": F.date_format(day, "yyyyMMdd"),
        "stamp_unpadded": F.date_format(day, "M_d_yyyy"),
        "stamp_short": F.date_format(day, "MM-dd-yy"),
    }
