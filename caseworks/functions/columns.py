"""Column-level building blocks (JVM-side ``Column`` expressions) and small argument helpers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseworks import policy

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def ts_lit(value) -> Column:
    """A timestamp literal. Naive datetimes and strings are read as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def in_domain(col: Column, domain) -> Column:
    """True when ``col`` is exactly one of ``domain``; NULL stays NULL."""
    return col.isin(list(domain))


def is_terminal(status: Column) -> Column:
    """Exactly Approved, Denied or Closed. NULL status is not terminal."""
    return F.coalesce(in_domain(status, policy.TERMINAL_STATUSES), F.lit(False))


def is_open(status: Column) -> Column:
    """Any status that is not exactly terminal, variants included."""
    return ~is_terminal(status)


def sla_breached(status: Column, due: Column, as_of) -> Column:
    """Open and due strictly before ``as_of``; NULL when open without a due date."""
    return F.when(is_terminal(status), F.lit(False)).otherwise(due < ts_lit(as_of))


def breached_true(status: Column, due: Column, as_of) -> Column:
    """``sla_breached`` folded to a plain boolean (NULL counts as not breached)."""
    return F.coalesce(sla_breached(status, due, as_of), F.lit(False))


def triage_rank(priority: Column) -> Column:
    """Urgent 0, High 1, Medium 2, anything else 3."""
    expr = F.lit(policy.OTHER_TRIAGE_RANK)
    for name, rank in sorted(policy.TRIAGE_RANK.items(), key=lambda kv: -kv[1]):
        expr = F.when(priority == name, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def sla_days(priority: Column) -> Column:
    """SLA length in days for a priority compared exactly."""
    expr = F.lit(policy.OTHER_SLA_DAYS)
    for name, days in policy.SLA_DAYS.items():
        expr = F.when(priority == name, F.lit(days)).otherwise(expr)
    return expr


def plus_days(ts: Column, days: Column) -> Column:
    """``ts`` plus whole days of 86,400 seconds, with no calendar adjustment."""
    return F.timestamp_micros(F.unix_micros(ts) + days.cast("long") * MICROS_PER_DAY)


def plus_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * MICROS_PER_SECOND))


def sla_due(start: Column, priority: Column) -> Column:
    """Due date: start plus the SLA days of the priority."""
    return plus_days(start, sla_days(priority))


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def days_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in days of 86,400 seconds, as a double."""
    return micros_between(later, earlier) / F.lit(float(MICROS_PER_DAY))


def round_half_away_tenths(total_micros: Column, count: Column) -> Column:
    """Mean of a micro-second sum over ``count``, in days, rounded half away
    from zero to one decimal, computed exactly in decimal arithmetic.

    ``total_micros`` must be a ``decimal(38,0)`` sum so that it cannot
    overflow; NULL when ``count`` is 0.
    """
    den = count.cast("decimal(38,0)") * F.lit(MICROS_PER_DAY).cast("decimal(38,0)")
    num = F.abs(total_micros) * F.lit(20).cast("decimal(38,0)") + den
    tenths = F.floor(num / (den * F.lit(2).cast("decimal(38,0)")))
    signed = F.when(total_micros < 0, -tenths).otherwise(tenths)
    return F.when(count > 0, signed.cast("double") / F.lit(10.0))


def case_number(case_id: Column, prefix: str = policy.CASE_NUMBER_PREFIX) -> Column:
    """Prefix plus the id zero-padded to at least six digits."""
    return F.concat(F.lit(prefix), F.format_string("%06d", case_id))


def nonempty(col: Column) -> Column:
    """``col`` with the empty string turned into NULL."""
    return F.when(col != "", col)


def sha256_prefix(data: Column, digits: int = 16) -> Column:
    """First ``digits`` lower-case hex digits of SHA-256 over binary ``data``."""
    return F.substring(F.sha2(data, 256), 1, digits)


def utf8(text: Column) -> Column:
    return F.encode(text, "UTF-8")


def display_date(ts: Column) -> Column:
    """UTC date like ``Mar 1, 2026``, or an em dash when NULL."""
    return F.coalesce(F.date_format(ts, "MMM d, yyyy"), F.lit("—"))


def slug(text: Column) -> Column:
    """Lower-cased with every run of white space replaced by one hyphen."""
    return F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", "-")


# Stands in for an escaped backslash while single backslashes are examined.
ESCAPED_BACKSLASH = "\u0000"


def like_literal(q: Column) -> Column:
    """A LIKE pattern from a search text: ``%`` and ``_`` stay wildcards, a
    backslash escapes a wildcard or another backslash, and a backslash before
    any other character (or at the end) is dropped."""
    pairs = F.regexp_replace(q, r"\\\\", ESCAPED_BACKSLASH)
    singles = F.regexp_replace(pairs, r"\\(?![%_])", "")
    return F.regexp_replace(singles, ESCAPED_BACKSLASH, r"\\\\")


def contains_pattern(text: Column, q: Column) -> Column:
    """``text ILIKE '%' || q || '%'`` with the escape rules of ``like_literal``."""
    pattern = F.concat(F.lit("%"), like_literal(q), F.lit("%"))
    return F.ilike(text, pattern)


def id_list(ids) -> list[int]:
    """Distinct ids, sorted, from one id or an iterable of ids."""
    if isinstance(ids, int):
        return [ids]
    return sorted({int(i) for i in ids})
