"""Which sites are vacant, and since when.

A site of one export is *vacant* when it is eligible (built or of unknown status, and the
primary site of its own cluster) and none of five exclusions applies to its key:
an active lease, a pending lease, a recent start with a lease, an unmarketable eligible
row, or a recent tower-stacked notice. Vacant sites with an open-ended lease are then
dropped, and each remaining site gets a vacancy status, date and duration.

All lease questions come from one per-site aggregate (:func:`lease_profile`), joined on
(export_date, site_no). Keying by export lets the same plan run one export or every
export at once (:mod:`towerlens.plans.history`); ``as_of`` defaults to each row's
export date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlens.config import (
    DEFAULT_VACANCY_DATE,
    LOOKBACK_MONTHS,
    NULL_TOKENS,
    STATUS_AFTER_LEASE,
    STATUS_NEVER_LEASED,
)
from towerlens.functions.dates import (
    after_cutoff,
    format_report_date,
    vacancy_days,
    vacancy_months,
    vacancy_years,
)
from towerlens.functions.dates import vacancy_date as vacancy_date_expr
from towerlens.operators.dedup import first_per_key
from towerlens.operators.filters import eligible_sites, is_unmarketable
from towerlens.operators.leases import SNAPSHOT_KEYS, lease_profile
from towerlens.sources.tables import ORDER_COL

VACANCY_COLUMNS: tuple[str, ...] = (
    "vacancy_status",
    "tenant_termination_date",
    "vacancy_date",
    "vacancy_days",
    "vacancy_months",
    "vacancy_years",
)


# Reasons for which a site isn't vacant.
EXCLUSIONS: tuple[str, ...] = ("active", "pending", "recent_with_lease", "unmarketable", "stacked")
# Lease facts that vacancy time is taken from.
LEASE_FACTS: tuple[str, ...] = ("n_leases", "has_open_ended", "last_termination", "first_listed_termination")


def _as_of(as_of: dt.date | Column | None) -> Column:
    if as_of is None:
        return F.col("export_date")
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of)


def _key_list(keys: Sequence[str]) -> list[str]:
    return list(keys)


def eligible_exclusions(
    sites: DataFrame,
    profile: DataFrame,
    as_of: dt.date | Column | None = None,
    months: int = LOOKBACK_MONTHS,
    tokens: tuple[str, ...] = NULL_TOKENS,
    keys: Sequence[str] = SNAPSHOT_KEYS,
) -> DataFrame:
    """Keys of eligible sites removed by one of the five exclusions, with the reason flags."""
    flagged = _site_facts(sites, profile, as_of, months, tokens, keys)
    return flagged.select(*keys, *EXCLUSIONS).where(" OR ".join(EXCLUSIONS))


def _site_facts(
    sites: DataFrame, profile: DataFrame, as_of: dt.date | Column | None, months: int, tokens: tuple[str, ...], keys: Sequence[str]
) -> DataFrame:
    """Per eligible site: whether each exclusion applies, and its lease facts."""
    eligible = eligible_sites(sites, tokens)
    site_flags = eligible.groupBy(*keys).agg(
        F.bool_or(after_cutoff(F.col("date_start"), _as_of(as_of), months)).alias("recent"),
        F.bool_or(is_unmarketable(F.col("display_on_web"))).alias("unmarketable"),
        F.bool_or(after_cutoff(F.col("othvr_date"), _as_of(as_of), months)).alias("stacked"),
    )
    joined = site_flags.join(profile, _key_list(keys), "left")
    leased = F.coalesce(F.col("n_leases"), F.lit(0)) > 0
    return joined.select(
        *keys,
        F.coalesce(F.col("has_active"), F.lit(False)).alias("active"),
        F.coalesce(F.col("has_pending"), F.lit(False)).alias("pending"),
        (F.col("recent") & leased).alias("recent_with_lease"),
        F.col("unmarketable"),
        F.col("stacked"),
        *LEASE_FACTS,
    )


def vacant_sites(
    sites: DataFrame,
    leases: DataFrame,
    as_of: dt.date | Column | None = None,
    months: int = LOOKBACK_MONTHS,
    tokens: tuple[str, ...] = NULL_TOKENS,
    keys: Sequence[str] = SNAPSHOT_KEYS,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Eligible site rows whose key has none of the five exclusions; rows unchanged.

    Exclusion is by key: one unmarketable eligible copy removes every row of that site.
    """
    profile = lease_profile(leases, _as_of(as_of), months, keys) if profile is None else profile
    excluded = eligible_exclusions(sites, profile, as_of, months, tokens, keys).select(*keys)
    eligible = eligible_sites(sites, tokens)
    return eligible.join(excluded, _key_list(keys), "left_anti").select(*sites.columns)


def recent_sites_with_lease(
    sites: DataFrame,
    leases: DataFrame,
    as_of: dt.date | Column | None = None,
    months: int = LOOKBACK_MONTHS,
    tokens: tuple[str, ...] = NULL_TOKENS,
    keys: Sequence[str] = SNAPSHOT_KEYS,
) -> DataFrame:
    """Eligible sites started after the cutoff whose key already carries a lease row."""
    recent = eligible_sites(sites, tokens).where(after_cutoff(F.col("date_start"), _as_of(as_of), months))
    # Distinct keys combine map-side, so a site with many leases sends one key per task.
    lease_keys = leases.select(*keys).distinct()
    return recent.join(lease_keys, _key_list(keys), "left_semi").select(*sites.columns)


def split_by_lease_history(vacant: DataFrame, leases: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Label each vacant row 'Naked' when its site has any lease row, else 'Always Naked'."""
    lease_keys = leases.select(*keys).distinct().withColumn("_leased", F.lit(True))
    return vacant.join(lease_keys, _key_list(keys), "left").select(
        *vacant.columns,
        F.when(F.col("_leased"), F.lit(STATUS_AFTER_LEASE)).otherwise(F.lit(STATUS_NEVER_LEASED)).alias("vacancy_status"),
    )


def exclude_open_ended(vacant: DataFrame, leases: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Drop vacant rows whose site has any lease without a termination date."""
    open_keys = leases.where(F.col("termination_date").isNull()).select(*keys).distinct()
    return vacant.join(open_keys, _key_list(keys), "left_anti").select(*vacant.columns)


def attach_termination(rows: DataFrame, leases: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS) -> DataFrame:
    """Add tenant_termination_date: the site's greatest lease termination, time of day kept."""
    last = leases.groupBy(*keys).agg(F.max("termination_date").alias("tenant_termination_date"))
    return rows.join(last, _key_list(keys), "left").select(*rows.columns, "tenant_termination_date")


def vacancy_date(rows: DataFrame, leases: DataFrame, keys: Sequence[str] = SNAPSHOT_KEYS, default: dt.date = DEFAULT_VACANCY_DATE) -> DataFrame:
    """site_no, vacancy_status and vacancy_date of rows that carry tenant_termination_date."""
    labelled = split_by_lease_history(rows, leases, keys)
    after_lease = F.col("vacancy_status") == F.lit(STATUS_AFTER_LEASE)
    return labelled.select(
        "site_no",
        "vacancy_status",
        vacancy_date_expr(after_lease, F.col("tenant_termination_date"), F.col("date_start"), F.col("othvr_date"), default).alias(
            "vacancy_date"
        ),
    )


def add_vacancy_time(
    vacant: DataFrame,
    leases: DataFrame,
    as_of: dt.date | Column | None = None,
    lease_pick: str = "latest",
    keys: Sequence[str] = SNAPSHOT_KEYS,
    default: dt.date = DEFAULT_VACANCY_DATE,
    months: int = LOOKBACK_MONTHS,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Drop vacant sites with an open-ended lease; add status, dates and duration.

    ``lease_pick`` chooses the termination date of a previously leased site:
    ``'latest'`` the greatest (one row per input row), ``'first'`` the termination of
    the site's first lease row in storage order.
    Columns added: vacancy_status, tenant_termination_date, vacancy_date, vacancy_days,
    vacancy_months, vacancy_years.
    """
    if lease_pick not in ("latest", "first"):
        raise ValueError(f"lease_pick must be 'latest' or 'first', not {lease_pick!r}")
    as_of_col = _as_of(as_of)
    profile = lease_profile(leases, as_of_col, months, keys) if profile is None else profile
    joined = vacant.join(profile.select(*keys, *LEASE_FACTS), _key_list(keys), "left")
    return _timed(joined, vacant.columns, as_of_col, lease_pick, default)


def _timed(joined: DataFrame, columns: Sequence[str], as_of_col: Column, lease_pick: str, default: dt.date) -> DataFrame:
    """``columns`` and vacancy time of site rows that carry their lease facts."""
    joined = joined.where(~F.coalesce(F.col("has_open_ended"), F.lit(False)))
    after_lease = F.coalesce(F.col("n_leases"), F.lit(0)) > 0
    if lease_pick == "first":
        termination = F.col("first_listed_termination")
    else:
        termination = F.col("last_termination")
    with_dates = joined.select(
        *columns,
        F.when(after_lease, F.lit(STATUS_AFTER_LEASE)).otherwise(F.lit(STATUS_NEVER_LEASED)).alias("vacancy_status"),
        F.when(after_lease, F.to_date(termination)).alias("tenant_termination_date"),
        vacancy_date_expr(after_lease, termination, F.col("date_start"), F.col("othvr_date"), default).alias("vacancy_date"),
    )
    return with_duration(with_dates, as_of_col)


def with_duration(rows: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Add vacancy_days, vacancy_months (days / 30) and vacancy_years (days / 365), truncated toward zero."""
    days = vacancy_days(F.col("vacancy_date"), _as_of(as_of))
    return (
        rows.withColumn("vacancy_days", days)
        .withColumn("vacancy_months", vacancy_months(F.col("vacancy_days")))
        .withColumn("vacancy_years", vacancy_years(F.col("vacancy_days")))
    )


def vacancy_duration(rows: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """site_no, vacancy_date and the duration up to ``as_of`` (each row's export date by default)."""
    return with_duration(rows.select("site_no", "vacancy_date", *([c for c in ["export_date"] if c in rows.columns])), as_of).select(
        "site_no", "vacancy_date", "vacancy_days", "vacancy_months", "vacancy_years"
    )


def format_dates(rows: DataFrame) -> DataFrame:
    """site_no with tenant_termination_date and vacancy_date rendered as MM/dd/yyyy text."""
    return rows.select(
        "site_no",
        format_report_date(F.col("tenant_termination_date")).alias("tenant_termination_text"),
        format_report_date(F.col("vacancy_date")).alias("vacancy_date_text"),
    )


def vacancy_list(
    sites: DataFrame,
    leases: DataFrame,
    as_of: dt.date | Column | None = None,
    lease_pick: str = "latest",
    months: int = LOOKBACK_MONTHS,
    tokens: tuple[str, ...] = NULL_TOKENS,
    keys: Sequence[str] = SNAPSHOT_KEYS,
    default: dt.date = DEFAULT_VACANCY_DATE,
) -> DataFrame:
    """Vacant sites with vacancy time. Leases are read once: the facts that decide whether a
    site is vacant and since when are joined to its rows together."""
    if lease_pick not in ("latest", "first"):
        raise ValueError(f"lease_pick must be 'latest' or 'first', not {lease_pick!r}")
    profile = lease_profile(leases, _as_of(as_of), months, keys)
    facts = _site_facts(sites, profile, as_of, months, tokens, keys)
    rows = eligible_sites(sites, tokens).join(facts, _key_list(keys), "left")
    excluded = F.coalesce(F.expr(" OR ".join(EXCLUSIONS)), F.lit(False))
    return _timed(rows.where(~excluded), sites.columns, _as_of(as_of), lease_pick, default)


def vacancy_time_per_lease(vacancies: DataFrame, leases: DataFrame, as_of: dt.date | Column | None = None) -> DataFrame:
    """Vacancy time of previously leased vacant sites, one row per lease and dated by it.

    A lease or site listed more than once counts once: a lease by its first row in storage
    order. Leases are the larger side of an inner join, which Spark can split where one site
    has very many.
    """
    sites = vacancies.where(F.col("vacancy_status") == F.lit(STATUS_AFTER_LEASE)).select("site_no", "vacancy_status").distinct()
    columns = ["lease_no", "site_no", "termination_date", ORDER_COL]
    once = first_per_key(leases.select(*columns), ["lease_no"], [F.col(ORDER_COL)])
    dated = once.join(sites, "site_no").select("lease_no", "site_no", "vacancy_status", F.to_date("termination_date").alias("vacancy_date"))
    return with_duration(dated, as_of)
