"""Row filters of the vacancy rules.

Text compares exactly (case and spaces matter) and a comparison with null is false,
except where a rule says otherwise: an unknown web flag counts as unmarketable and an
unknown deal status as open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlens.config import (
    ACTIVE_FLAG,
    BUILT_STATUS,
    CLOSED_DEAL_STATUSES,
    INACTIVE_FLAG,
    LOOKBACK_MONTHS,
    NULL_TOKENS,
    WEB_LISTED,
)
from towerlens.functions.dates import after_cutoff, is_null_token


def is_built(status: str, tokens: tuple[str, ...] = NULL_TOKENS, built: str = BUILT_STATUS) -> Column:
    """The named status column is null, a null token, or exactly 'Built'."""
    return is_null_token(status, tokens) | F.coalesce(F.col(status) == F.lit(built), F.lit(False))


def is_cluster_primary(site_no: Column, cluster: Column) -> Column:
    """The site is its own cluster's primary site; a null on either side fails."""
    return F.coalesce(cluster == site_no, F.lit(False))


def is_eligible(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    return is_built("status_of_progress", tokens) & is_cluster_primary(F.col("site_no"), F.col("site_cluster_name"))


def built_sites(sites: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS, built: str = BUILT_STATUS) -> DataFrame:
    """Sites whose construction status is built or unknown."""
    return sites.where(is_built("status_of_progress", tokens, built))


def cluster_primary_sites(sites: DataFrame) -> DataFrame:
    """Sites that are the primary site of their own cluster."""
    return sites.where(is_cluster_primary(F.col("site_no"), F.col("site_cluster_name")))


def eligible_sites(sites: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Built-or-unknown sites that are their own cluster primary."""
    return sites.where(is_eligible(sites, tokens))


def leases_by_activity(leases: DataFrame, flag: str = ACTIVE_FLAG) -> DataFrame:
    """Lease rows whose active flag equals ``flag`` exactly."""
    return leases.where(F.col("is_active") == F.lit(flag))


def is_pending(as_of, months: int = LOOKBACK_MONTHS, inactive: str = INACTIVE_FLAG) -> Column:
    return (
        F.coalesce(F.col("is_active") == F.lit(inactive), F.lit(False))
        & F.col("termination_date").isNull()
        & after_cutoff(F.col("commencement_date"), as_of, months)
    )


def pending_leases(leases: DataFrame, as_of: dt.date, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Inactive leases without a termination date that commenced after the cutoff: planned tenants."""
    return leases.where(is_pending(as_of, months))


def recent_sites(sites: DataFrame, as_of: dt.date, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Sites whose start date lies strictly after the lookback cutoff."""
    return sites.where(after_cutoff(F.col("date_start"), as_of, months))


def recently_stacked_sites(sites: DataFrame, as_of: dt.date, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Sites whose tower-stacked notice was sent after the lookback cutoff."""
    return sites.where(after_cutoff(F.col("othvr_date"), as_of, months))


def is_unmarketable(flag: Column, listed: str = WEB_LISTED) -> Column:
    """Not exactly listed on the web; an unknown flag counts as unmarketable."""
    return ~flag.eqNullSafe(F.lit(listed))


def unmarketable_sites(sites: DataFrame, listed: str = WEB_LISTED) -> DataFrame:
    """Sites not shown on the marketing web listing, unknown flags included."""
    return sites.where(is_unmarketable(F.col("display_on_web"), listed))


def open_ended_leases(leases: DataFrame) -> DataFrame:
    """Lease rows without a termination date, whatever their flag or age."""
    return leases.where(F.col("termination_date").isNull())


def is_open_deal(status: Column, closed: tuple[str, ...] = CLOSED_DEAL_STATUSES) -> Column:
    """Neither closed status exactly; a null status stays open."""
    return status.isNull() | ~status.isin(*closed)


def require_start_date(vacancies: DataFrame) -> DataFrame:
    """Drop vacant-site rows without a start date, as the report does after de-duplication."""
    return vacancies.where(F.col("date_start").isNotNull())
