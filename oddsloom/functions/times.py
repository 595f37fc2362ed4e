"""Date arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_BITS_PER_WORD = 64


def epoch_ms(day: date) -> int:
    """Return midnight UTC on ``day`` in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def days(num_days: int) -> str:
    """Return a BIGINT literal for ``num_days`` days in milliseconds."""
    return f"{num_days * DAY_MS}L"


def period_index(time_ms: str, width_ms: int) -> str:
    """Return SQL for the index of the ``width_ms`` period containing ``time_ms``, using floor division."""
    return f"floor(({time_ms}) / {width_ms}L)"


def whole_days(duration_ms: str) -> str:
    """Return SQL that floors a duration to 24-hour periods. For a timestamp, this is its UTC day index."""
    return period_index(duration_ms, DAY_MS)


def day_index_to_date(day_index: str) -> str:
    """Return SQL that converts a UTC day index to a DATE, or null if it is out of range."""
    return f"date_from_unix_date(try_cast({day_index} AS INT))"


def utc_date(time_ms: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return day_index_to_date(whole_days(time_ms))


def utc_month(time_ms: str) -> str:
    """Return SQL for the first day of a timestamp's UTC month."""
    return f"trunc({utc_date(time_ms)}, 'month')"


def month_index(day: str) -> str:
    """Return SQL that converts a DATE to a month index, so that differences are in calendar months."""
    return f"(year({day}) * 12 + month({day}) - 1)"


def month_index_to_date(index: str) -> str:
    """Return SQL that converts a :func:`month_index` to the first day of that month."""
    return f"add_months(DATE '1970-01-01', CAST({index} - 1970 * 12 AS INT))"


def in_lookback(time_ms: str, anchor_ms: str, window_days: int) -> str:
    """Return SQL that is true if ``time_ms`` is at most ``window_days`` before ``anchor_ms``, or any time after it."""
    return f"({time_ms} >= {anchor_ms} - {days(window_days)})"


def count_lookback_dates(
    time_ms: str, anchor_ms: str, window_days: int, only: str = "true"
) -> str:
    """Return a SQL aggregate that counts distinct UTC dates in the lookback window ending at ``anchor_ms``.

    Dates are tracked in a bitmap, which allows map-side aggregation and avoids a DISTINCT shuffle.
    """
    day_offset = f"CAST({whole_days(anchor_ms)} - {whole_days(time_ms)} AS INT)"
    condition = f"{only} AND {in_lookback(time_ms, anchor_ms, window_days)} AND {time_ms} <= {anchor_ms}"
    bit_counts = [
        f"bit_count(bit_or(IF({condition} AND {day_offset} DIV {_BITS_PER_WORD} = {word_index},"
        f" shiftleft(1L, {day_offset} % {_BITS_PER_WORD}), 0L)))"
        for word_index in range(window_days // _BITS_PER_WORD + 1)
    ]
    return f"CAST({' + '.join(bit_counts)} AS BIGINT)"
