"""Runnable jobs: each takes a session and the folder holding the exports.

Every function here reads the raw tables from ``tables_dir`` (one Parquet file or folder
per table), runs one query with the default run date and returns a DataFrame. Jobs that
must write (ingest, report, search requests, current deals, streams) write under the
shared checkpoint folder of the session (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import itertools
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.config import DEFAULT_EXPORT_DATE, LOOKBACK_MONTHS, PREVIOUS_EXPORT_DATE, SEARCH_RADIUS_MILES
from towerlens.functions import dates as date_fns
from towerlens.functions.text import carriers_with_need, owner_group
from towerlens.operators import deals as deal_ops
from towerlens.operators import filters
from towerlens.operators.decom import latest_decom, with_created_at
from towerlens.operators.graph import cluster_roots
from towerlens.operators.leases import latest_termination, lease_profile
from towerlens.operators.proximity import (
    hrr_counts_within_radius,
    nearest_per_owner,
    pivot_nearby,
    radius_join,
    search_requests,
)
from towerlens.plans import audits, changes, history, leasing, occupancy, outlook, report, stats, vacancy
from towerlens.session import ensure_checkpoint_dir
from towerlens.sources import deal_exports, ingest, sinks
from towerlens.sources.snapshots import dated_snapshot, latest_snapshot
from towerlens.sources.tables import (
    DEALS,
    DECOM,
    DEMAND,
    FINANCIALS,
    HRR_TOWERS,
    LEASES,
    ORDER_COL,
    SITES,
    TRACKER_DOWNLOADS,
    for_export,
    read_parquet,
    read_table,
    table_path,
    without_order,
)


def load_exports(spark: SparkSession, tables_dir: str) -> report.Exports:
    """Read and validate the seven exports."""
    return report.Exports(
        sites=read_table(spark, tables_dir, SITES),
        leases=read_table(spark, tables_dir, LEASES),
        deals=read_table(spark, tables_dir, DEALS),
        demand=read_table(spark, tables_dir, DEMAND),
        decom=read_table(spark, tables_dir, DECOM),
        financials=read_table(spark, tables_dir, FINANCIALS),
        towers=read_table(spark, tables_dir, HRR_TOWERS),
    )


def output_path(spark: SparkSession, tables_dir: str, name: str, fresh: bool = False) -> str:
    """A table location for ``name`` under the shared checkpoint folder.

    The folder is specific to the input folder, so runs over different inputs never
    share a table. Stable locations serve tables that a rerun updates in place (the dated
    report, the current deals, stream outputs with their checkpoints); ``fresh`` adds a
    per-run folder for outputs that are written once, so nothing earlier is replaced.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    if fresh:
        return f"{root}/towerlens/{tag}/runs/{_RUN_ID}/{name}"
    return f"{root}/towerlens/{tag}/{name}"


def _next_run_folder() -> str:
    return f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S')}-{os.getpid()}-{uuid.uuid4().hex[:8]}"


_RUN_ID = _next_run_folder()
_WRITES = itertools.count()


def _fresh(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A folder no earlier write of this process used."""
    return output_path(spark, tables_dir, f"{name}/{next(_WRITES)}", fresh=True)


def _sites(spark, tables_dir, export_date=DEFAULT_EXPORT_DATE) -> DataFrame:
    return for_export(read_table(spark, tables_dir, SITES), export_date)


def _leases(spark, tables_dir, export_date=DEFAULT_EXPORT_DATE) -> DataFrame:
    return for_export(read_table(spark, tables_dir, LEASES), export_date)


# Filters -----------------------------------------------------------------------------


def built_sites_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Sites of the export whose construction status is built or unknown."""
    return without_order(filters.built_sites(_sites(spark, tables_dir, export_date)))


def cluster_primary_sites_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Sites of the export that are their own cluster's primary site."""
    return without_order(filters.cluster_primary_sites(_sites(spark, tables_dir, export_date)))


def leases_by_activity_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE, flag: str = "Yes") -> DataFrame:
    """Lease rows of the export whose active flag equals ``flag`` exactly."""
    return without_order(filters.leases_by_activity(_leases(spark, tables_dir, export_date), flag))


def pending_leases_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Inactive leases without termination that commenced after the cutoff: planned tenants."""
    return without_order(filters.pending_leases(_leases(spark, tables_dir, export_date), export_date))


def recent_sites_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Sites of the export started after the 18-month cutoff."""
    return without_order(filters.recent_sites(_sites(spark, tables_dir, export_date), export_date))


def recently_stacked_sites_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Sites of the export with a tower-stacked notice after the cutoff."""
    return without_order(filters.recently_stacked_sites(_sites(spark, tables_dir, export_date), export_date))


def unmarketable_sites_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Sites of the export not listed on the web, unknown flags included."""
    return without_order(filters.unmarketable_sites(_sites(spark, tables_dir, export_date)))


def open_ended_leases_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Lease rows of the export without a termination date."""
    return without_order(filters.open_ended_leases(_leases(spark, tables_dir, export_date)))


def open_deals_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Current deal versions as of the run date that are neither executed nor dead."""
    deals = read_table(spark, tables_dir, DEALS)
    return deal_ops.open_deals(deals, export_date).select(*deal_ops.DEAL_COLUMNS)


def recent_sites_with_lease_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Eligible sites started after the cutoff that already carry a lease row."""
    sites, leases = _sites(spark, tables_dir, export_date), _leases(spark, tables_dir, export_date)
    return without_order(vacancy.recent_sites_with_lease(sites, leases, export_date))


# Vacancy -----------------------------------------------------------------------------


def vacant_sites_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Eligible sites of the export without any of the five exclusions."""
    sites, leases = _sites(spark, tables_dir, export_date), _leases(spark, tables_dir, export_date)
    return without_order(vacancy.vacant_sites(sites, leases, export_date))


def _vacancies(spark, tables_dir, export_date=DEFAULT_EXPORT_DATE, lease_pick="latest") -> DataFrame:
    sites, leases = _sites(spark, tables_dir, export_date), _leases(spark, tables_dir, export_date)
    return vacancy.vacancy_list(sites, leases, export_date, lease_pick=lease_pick, keys=("site_no",))


def add_vacancy_time_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE, lease_pick: str = "latest") -> DataFrame:
    """Vacant sites with status, termination and vacancy dates, and duration."""
    return without_order(_vacancies(spark, tables_dir, export_date, lease_pick))


def lease_profile_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """One row of lease facts per site of the export."""
    profile = lease_profile(_leases(spark, tables_dir, export_date), F.lit(export_date), LOOKBACK_MONTHS, keys=("site_no",))
    return profile.select("site_no", "n_leases", "has_active", "has_pending", "has_open_ended", "last_termination", "first_listed_termination")


def latest_termination_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Each site's lease row with the latest termination date."""
    columns = ["site_no", "lease_no", "is_active", "commencement_date", "termination_date"]
    return latest_termination(_leases(spark, tables_dir, export_date).select(*columns, ORDER_COL)).select(*columns)


def split_by_lease_history_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacant sites labelled as vacant after a lease or never leased."""
    sites, leases = _sites(spark, tables_dir, export_date), _leases(spark, tables_dir, export_date)
    vacant = vacancy.vacant_sites(sites, leases, export_date)
    return without_order(vacancy.split_by_lease_history(vacant, leases))


def exclude_open_ended_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacant sites without any open-ended lease."""
    sites, leases = _sites(spark, tables_dir, export_date), _leases(spark, tables_dir, export_date)
    vacant = vacancy.vacant_sites(sites, leases, export_date)
    return without_order(vacancy.exclude_open_ended(vacant, leases))


def _terminated(spark, tables_dir, export_date):
    sites, leases = _sites(spark, tables_dir, export_date), _leases(spark, tables_dir, export_date)
    vacant = vacancy.vacant_sites(sites, leases, export_date)
    return vacancy.attach_termination(vacancy.exclude_open_ended(vacant, leases), leases), leases


def attach_termination_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacant sites without open-ended leases, with their latest lease termination."""
    rows, _ = _terminated(spark, tables_dir, export_date)
    return without_order(rows)


def vacancy_date_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """The date from which each vacant site counts as vacant."""
    rows, leases = _terminated(spark, tables_dir, export_date)
    return vacancy.vacancy_date(rows, leases)


def format_dates_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """The vacancy list's dates as MM/dd/yyyy report text."""
    return vacancy.format_dates(_vacancies(spark, tables_dir, export_date))


def vacancy_duration_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE, as_of: dt.date | None = None) -> DataFrame:
    """Vacancy length in days, months and years up to ``as_of`` (the run date by default)."""
    return vacancy.vacancy_duration(_vacancies(spark, tables_dir, export_date), as_of or export_date)


def first_row_per_site_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """One vacancy row per site, picked the way the report picks it."""
    return without_order(report.first_row_per_site(_vacancies(spark, tables_dir, export_date)))


def report_columns_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacancy rows without working and contact columns."""
    return without_order(report.report_columns(_vacancies(spark, tables_dir, export_date)))


def require_start_date_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacancy rows whose site has a start date."""
    return without_order(filters.require_start_date(_vacancies(spark, tables_dir, export_date)))


def vacancy_changes_job(
    spark: SparkSession,
    tables_dir: str,
    previous_date: dt.date = PREVIOUS_EXPORT_DATE,
    current_date: dt.date = DEFAULT_EXPORT_DATE,
) -> DataFrame:
    """Sites newly vacant and sites no longer vacant between two exports."""
    either = F.col("export_date").isin(previous_date, current_date)
    sites, leases = (read_table(spark, tables_dir, name).where(either) for name in (SITES, LEASES))
    return changes.vacancy_changes(vacancy.vacancy_list(sites, leases), previous_date, current_date)


def vacancy_time_first_listed_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacancy time with each leased site dated by its first-listed lease termination.

    Dates a previously leased site by the termination of its first lease row in the
    export's storage order instead of the latest one, for reconciling with reports that
    were made under that rule.
    """
    return without_order(_vacancies(spark, tables_dir, export_date, lease_pick="first"))


def vacancy_time_per_lease_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacancy time with one row per lease of a previously leased site, each dated by that lease."""
    return vacancy.vacancy_time_per_lease(_vacancies(spark, tables_dir, export_date), _leases(spark, tables_dir, export_date), export_date)


def vacancy_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export date and status: vacant sites and how long they have been vacant."""
    sites = read_table(spark, tables_dir, SITES)
    leases = read_table(spark, tables_dir, LEASES)
    return history.vacancy_trend(history.vacancy_history(sites, leases))


def vacancy_duration_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export date, status and duration band: how many sites have been vacant how long."""
    sites = read_table(spark, tables_dir, SITES)
    leases = read_table(spark, tables_dir, LEASES)
    return history.vacancy_duration_bands(history.vacancy_history(sites, leases))


def vacancy_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancy status and duration of every site at every export date, in one plan."""
    sites = read_table(spark, tables_dir, SITES)
    leases = read_table(spark, tables_dir, LEASES)
    return history.vacancy_history(sites, leases)


def approx_vacancy_days_quantiles_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Approximate median and 90th percentile of vacancy days per status."""
    return stats.approx_vacancy_days_quantiles(_vacancies(spark, tables_dir, export_date))


# Enrichment --------------------------------------------------------------------------


def deal_summary_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Per site: open deals as of the run date and which major carriers have one."""
    deals = read_table(spark, tables_dir, DEALS)
    return deal_ops.deal_summary(deal_ops.open_deals(deals, export_date, columns=deal_ops.COUNTED_COLUMNS))


def stale_deal_audit_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Per carrier, open deals that have not moved for 180 days as of the run date."""
    return deal_ops.stale_deal_audit(read_table(spark, tables_dir, DEALS), export_date)


def attach_deals_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacancy rows with open-deal counts and carrier flags, defaulting to none."""
    deals = read_table(spark, tables_dir, DEALS)
    summary = deal_ops.deal_summary(deal_ops.open_deals(deals, export_date, columns=deal_ops.COUNTED_COLUMNS))
    return without_order(report.attach_deals(_vacancies(spark, tables_dir, export_date), summary))


def attach_demand_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacancy rows with the carrier scores and need labels of the site's first demand row."""
    demand = read_table(spark, tables_dir, DEMAND)
    return without_order(report.attach_demand(_vacancies(spark, tables_dir, export_date), demand))


def latest_decom_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's most recently created decommission project."""
    return latest_decom(read_table(spark, tables_dir, DECOM))


def attach_decom_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacancy rows with the latest decommission project's status and date."""
    latest = latest_decom(read_table(spark, tables_dir, DECOM))
    return without_order(report.attach_decom(_vacancies(spark, tables_dir, export_date), latest))


def latest_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest financial download, by the number in its file name."""
    return without_order(latest_snapshot(read_table(spark, tables_dir, FINANCIALS)))


def attach_financials_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacancy rows with the site's measures from the newest financial download."""
    newest = latest_snapshot(read_table(spark, tables_dir, FINANCIALS))
    return without_order(report.attach_financials(_vacancies(spark, tables_dir, export_date), newest))


def parse_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decommission created dates read from their mixed formats; unreadable text fails."""
    decom = read_table(spark, tables_dir, DECOM)
    return with_created_at(decom).select("project_id", "created_date", "created_at")


def carriers_with_need_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many carriers show high need or new coverage on each demand row."""
    demand = read_table(spark, tables_dir, DEMAND)
    return demand.select("site_no", "att_overall_need", "vzw_overall_need", "tmo_overall_need", carriers_with_need().alias("carriers_with_need"))


# Nearby towers -----------------------------------------------------------------------


def _pairs(spark, tables_dir, export_date=DEFAULT_EXPORT_DATE, radius: float = SEARCH_RADIUS_MILES) -> DataFrame:
    sites = _sites(spark, tables_dir, export_date)
    towers = read_table(spark, tables_dir, HRR_TOWERS)
    return radius_join(search_requests(sites, radius), towers, radius)


def radius_join_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """All site and high-rent tower pairs within half a mile, with distance."""
    return _pairs(spark, tables_dir, export_date)


def nearest_per_owner_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """The nearest high-rent tower per site and owner group."""
    return nearest_per_owner(_pairs(spark, tables_dir, export_date))


def pivot_nearby_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Nearest ATT, T-Mobile and Verizon tower names per site."""
    return pivot_nearby(nearest_per_owner(_pairs(spark, tables_dir, export_date)))


def nearby_hrr_report_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """For every site with a near tower, the nearest tower of each major owner."""
    return pivot_nearby(nearest_per_owner(_pairs(spark, tables_dir, export_date)))


def hrr_counts_within_radius_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Towers per site and owner group within half a mile, and the nearest distance."""
    return hrr_counts_within_radius(_pairs(spark, tables_dir, export_date))


def attach_nearby_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacancy rows with the nearest major-owner tower names."""
    pivot = pivot_nearby(nearest_per_owner(_pairs(spark, tables_dir, export_date)))
    return without_order(report.attach_nearby(_vacancies(spark, tables_dir, export_date), pivot))


def owner_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tower's owner group: the owner text up to its first space."""
    towers = read_table(spark, tables_dir, HRR_TOWERS)
    return towers.select("tower_id", "site_owner", owner_group(F.col("site_owner")).alias("owner_group"))


# The report --------------------------------------------------------------------------


def _report_full(spark, tables_dir, export_date, lease_pick="latest") -> DataFrame:
    exports = load_exports(spark, tables_dir)
    return report.vacancy_report(exports, export_date, lease_pick=lease_pick)


def _publish_report(
    spark: SparkSession, tables_dir: str, export_date: dt.date, name: str = "vacancy_report", lease_pick: str = "latest"
) -> DataFrame:
    """Build the report once, write the search requests and the dated report partition, and
    return that partition's rows. They are checkpointed, so that they stay readable when a
    later run replaces the partition."""
    # Both writes read the same rows; keep them once. Lost blocks recompute from lineage.
    full = _report_full(spark, tables_dir, export_date, lease_pick).persist(StorageLevel.MEMORY_AND_DISK)
    sinks.write_search_requests(
        report.search_requests_of(full), _fresh(spark, tables_dir, "search_requests"), export_date
    )
    table = output_path(spark, tables_dir, name)
    view = report.report_view(full, ordered=False)
    sinks.write_report(view, table, export_date)
    full.unpersist()
    return sinks.read_report(spark, table, export_date).checkpoint()


def vacancy_report_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """The dated report, written with its search requests and read back in site order."""
    return _publish_report(spark, tables_dir, export_date).drop("report_date").orderBy(F.col("site_no").asc_nulls_last())


def vacancy_report_by_first_lease_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """The report with vacancy dated by each site's first-listed lease, in a table of its own."""
    rows = _publish_report(spark, tables_dir, export_date, "vacancy_report_by_first_lease", lease_pick="first")
    return rows.drop("report_date").orderBy(F.col("site_no").asc_nulls_last())


def saved_report_changes_job(
    spark: SparkSession, tables_dir: str, previous_date: dt.date = PREVIOUS_EXPORT_DATE, current_date: dt.date = DEFAULT_EXPORT_DATE
) -> DataFrame:
    """Sites that joined or left the report between two saved reports."""
    saved = [_publish_report(spark, tables_dir, day).select("site_no", "report_date") for day in sorted({previous_date, current_date})]
    return changes.vacancy_changes(functools.reduce(DataFrame.union, saved), previous_date, current_date, "report_date")


def decommission_prospects_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Long-vacant sites nobody wants or removes yet, ranked by cost within their state."""
    return report.decommission_prospects(_report_rows(spark, tables_dir, export_date), read_table(spark, tables_dir, DECOM))


def write_report_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """The report written as its dated partition (replacing only that date), read back."""
    return _publish_report(spark, tables_dir, export_date)


def search_requests_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Search requests of the report's sites, written as CSV for the export date and read back.

    The report's rows depend on sites and leases only (enrichment never adds or drops
    rows), so the requests are built without the enrichment joins.
    """
    rows = report.report_rows(_vacancies(spark, tables_dir, export_date))
    folder = sinks.write_search_requests(
        report.search_requests_of(rows), _fresh(spark, tables_dir, "search_requests"), export_date
    )
    return sinks.read_search_requests(spark, folder)


def _report_rows(spark, tables_dir, export_date) -> DataFrame:
    return report.report_view(_report_full(spark, tables_dir, export_date), ordered=False)


def carrier_opportunities_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Report sites where a carrier shows need but has no open deal."""
    return report.carrier_opportunities(_report_rows(spark, tables_dir, export_date))


def vacant_cost_by_market_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Operating cost and cash flow of vacant sites per state or province."""
    return report.vacant_cost_by_market(_report_rows(spark, tables_dir, export_date))


def vacancy_summary_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Report sites by status and whole years vacant, with coverage counts."""
    return report.vacancy_summary(_report_rows(spark, tables_dir, export_date))


# Leasing -----------------------------------------------------------------------------


def vacancy_exclusions_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Whether each site of the export is on the vacancy report, and every reason that keeps it off."""
    return leasing.vacancy_exclusions(_sites(spark, tables_dir, export_date), _leases(spark, tables_dir, export_date), export_date)


def upcoming_vacancies_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Leased sites whose last lease ends within the next 18 months, and the rent at risk."""
    return leasing.upcoming_vacancies(_sites(spark, tables_dir, export_date), _leases(spark, tables_dir, export_date), export_date)


def vacancy_periods_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Every past gap between tenants at a site, to learn how long re-leasing takes."""
    return leasing.vacancy_periods(_leases(spark, tables_dir, export_date))


def relocation_leads_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """For each high-rent tower near a vacant site, the nearest one its carrier could move to."""
    rows = report.report_rows(_vacancies(spark, tables_dir, export_date))
    leads = leasing.relocation_leads(rows, read_table(spark, tables_dir, HRR_TOWERS))
    open_deals = deal_ops.open_deals(read_table(spark, tables_dir, DEALS), export_date, columns=deal_ops.COUNTED_COLUMNS)
    return report.attach_deals(leads, deal_ops.deal_summary(open_deals)).select(
        "tower_id", "tower_name", "owner_group", "site_no", "distance_miles", "deals_in_progress", "vacant_sites_near"
    )


def _report_sites(spark, tables_dir, export_date) -> DataFrame:
    """The vacancy report's rows before anything is attached to them."""
    return report.report_rows(_vacancies(spark, tables_dir, export_date))


def cluster_vacancy_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Whether the other towers of each vacant site's cluster still have tenants."""
    roots = cluster_roots_job(spark, tables_dir, export_date)
    return occupancy.cluster_vacancy(_report_sites(spark, tables_dir, export_date), roots, _leases(spark, tables_dir, export_date))


def monthly_occupancy_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Towers standing and let at the end of every month, years further back than any export."""
    return occupancy.monthly_occupancy(_sites(spark, tables_dir, export_date), _leases(spark, tables_dir, export_date), export_date)


def removed_sites_still_costing_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Removed towers whose land still has operating expenses."""
    newest = latest_snapshot(read_table(spark, tables_dir, FINANCIALS))
    return report.removed_sites_still_costing(latest_decom_job(spark, tables_dir), newest, _leases(spark, tables_dir, export_date), export_date)


def second_tracker_deals_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacant sites with open deals in the second tracker, which the vacancy report doesn't count."""
    open_rows = deal_ops.open_deals(read_table(spark, tables_dir, DEALS), export_date, columns=deal_ops.COUNTED_COLUMNS)
    rows = report.attach_deals(_report_sites(spark, tables_dir, export_date).select("site_no"), deal_ops.deal_summary(open_rows))
    return report.second_tracker_deals(rows, ingest_deal_exports_job(spark, tables_dir), export_date)


def deal_forecast_job(
    spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE, forecast_day: dt.date = outlook.FORECAST_DAY
) -> DataFrame:
    """The chance of a new leasing deal at every site in the 90 days from the forecast day."""
    return outlook.deal_forecast(_sites(spark, tables_dir, export_date), read_table(spark, tables_dir, DEALS), forecast_day)


def deal_outlook_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """How past deals at the stage of each open deal on a vacant site ended."""
    return outlook.deal_outlook(_report_sites(spark, tables_dir, export_date), read_table(spark, tables_dir, DEALS), export_date)


def demand_score_check_job(
    spark: SparkSession, tables_dir: str, since: dt.date = outlook.SCORES_SINCE, export_date: dt.date = DEFAULT_EXPORT_DATE
) -> DataFrame:
    """Whether the pre-screening scores foretold new deals, per carrier and tenth of the score."""
    demand = report.first_demand_per_site(read_table(spark, tables_dir, DEMAND))
    return outlook.demand_score_check(demand, read_table(spark, tables_dir, DEALS), since, export_date)


# Changes and audits ------------------------------------------------------------------


def site_attribute_changes_job(
    spark: SparkSession, tables_dir: str, previous_date: dt.date = PREVIOUS_EXPORT_DATE, current_date: dt.date = DEFAULT_EXPORT_DATE
) -> DataFrame:
    """Site attributes that changed between two exports."""
    return changes.site_attribute_changes(_sites(spark, tables_dir, previous_date), _sites(spark, tables_dir, current_date))


def lease_changes_job(
    spark: SparkSession, tables_dir: str, previous_date: dt.date = PREVIOUS_EXPORT_DATE, current_date: dt.date = DEFAULT_EXPORT_DATE
) -> DataFrame:
    """Leases added, removed or changed between two exports."""
    return changes.lease_changes(_leases(spark, tables_dir, previous_date), _leases(spark, tables_dir, current_date))


def duplicate_site_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites listed more than once in one export, and whether the copies agree."""
    return audits.duplicate_site_audit(read_table(spark, tables_dir, SITES))


def _feeds(spark, tables_dir) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in (LEASES, DEALS, DEMAND, DECOM, FINANCIALS)}


def orphan_reference_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed site keys matching no site, and whether tidying would match."""
    return audits.orphan_reference_audit(read_table(spark, tables_dir, SITES), _feeds(spark, tables_dir))


def validate_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per export that exact-match rules would silently mishandle."""
    feeds = _feeds(spark, tables_dir)
    return audits.validate_exports(read_table(spark, tables_dir, SITES), feeds[LEASES], feeds)


def deal_status_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive status pairs across deal versions."""
    return deal_ops.deal_status_transitions(read_table(spark, tables_dir, DEALS))


def approx_distinct_deal_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation month and carrier: distinct deals and approximate distinct sites."""
    return stats.approx_distinct_deal_sites(read_table(spark, tables_dir, DEALS))


def cluster_roots_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Each site's cluster root and hop count, following cluster pointers."""
    ensure_checkpoint_dir(spark)
    return cluster_roots(_sites(spark, tables_dir, export_date))


# Dates and snapshots -----------------------------------------------------------------


def lookback_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18-month cutoff of each export date."""
    days = read_table(spark, tables_dir, SITES).select("export_date").distinct()
    return days.select("export_date", date_fns.lookback_cutoff(F.col("export_date")).alias("cutoff"))


def date_stamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run-date stamps used in export, output and report names."""
    days = read_table(spark, tables_dir, SITES).select("export_date").distinct()
    stamps = date_fns.date_stamps(F.col("export_date"))
    return days.select("export_date", *[c.alias(n) for n, c in stamps.items()])


def dated_snapshot_job(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """The site export of ``run_date``, or of the default export when that date has none."""
    return without_order(dated_snapshot(read_table(spark, tables_dir, SITES), run_date))


# Ingest ------------------------------------------------------------------------------


def ingest_sites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed site table partitioned by export date, with row positions."""
    return ingest.ingest_sites(spark, tables_dir, _fresh(spark, tables_dir, "conformed/tower_sites"))


def ingest_leases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed lease table partitioned by export date, with row positions."""
    return ingest.ingest_leases(spark, tables_dir, _fresh(spark, tables_dir, "conformed/tenant_leases"))


def ingest_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed carrier-demand table with row positions."""
    return ingest.ingest_demand(spark, tables_dir, _fresh(spark, tables_dir, "conformed/carrier_demand"))


def ingest_decom_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed decommission table with parsed dates; unreadable dates quarantined."""
    return ingest.ingest_decom(
        spark,
        tables_dir,
        _fresh(spark, tables_dir, "conformed/decom_projects"),
        _fresh(spark, tables_dir, "quarantine/decom_projects"),
    )


def ingest_deal_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deals of all leasing-project CSV downloads; unreadable records and files quarantined."""
    return deal_exports.ingest_deal_exports(
        spark,
        read_parquet(spark, table_path(tables_dir, TRACKER_DOWNLOADS)),
        _fresh(spark, tables_dir, "conformed/deal_exports"),
        _fresh(spark, tables_dir, "quarantine/deal_exports"),
    )


def ingest_financials_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest financial download as a conformed per-site table."""
    return ingest.ingest_financials(spark, tables_dir, _fresh(spark, tables_dir, "conformed/site_financials"))


def ingest_hrr_towers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed high-rent towers with owner groups; unusable coordinates quarantined."""
    return ingest.ingest_hrr_towers(
        spark,
        tables_dir,
        _fresh(spark, tables_dir, "conformed/hrr_towers"),
        _fresh(spark, tables_dir, "quarantine/hrr_towers"),
    )


# Deal feed: batch upsert and streams -------------------------------------------------

_STREAM_LAYOUT = "v4"  # bump when a stream's output layout changes, so old state is not resumed


def _stream_paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    base = output_path(spark, tables_dir, f"streams/{_STREAM_LAYOUT}/{name}")
    return f"{base}/table", f"{base}/_checkpoint"


def merge_deal_updates_job(spark: SparkSession, tables_dir: str, export_date: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Upsert the feed's versions up to the run date into a current-deals table."""
    from towerlens.sources import deal_log

    feed = deal_ops.versions_until(read_table(spark, tables_dir, DEALS).drop(ORDER_COL), export_date)
    batch_id = int(export_date.strftime("%Y%m%d"))
    batches, table = output_path(spark, tables_dir, "deal_batches"), _fresh(spark, tables_dir, "current_deals")
    return deal_log.merge_deal_updates(spark, feed, batches, batch_id, table)


def deal_feed_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-deals table kept up to date from the deal feed read as a stream."""
    from towerlens.sources import deal_log
    from towerlens.streaming import deals as streams

    ensure_checkpoint_dir(spark)
    table, checkpoint = _stream_paths(spark, tables_dir, "current_deals")
    stream = streams.read_deal_stream(spark, f"{tables_dir.rstrip('/')}/{DEALS}.parquet")
    streams.deal_feed_stream(spark, stream, table, checkpoint)
    return deal_log.write_current(deal_log.read_current(spark, table), _fresh(spark, tables_dir, "streamed_deals"))


def open_deal_summary_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-site open-deal summaries maintained as deal versions stream in."""
    from towerlens.streaming import deals as streams

    ensure_checkpoint_dir(spark)
    base, checkpoint = _stream_paths(spark, tables_dir, "open_deal_summary")
    stream = streams.read_deal_stream(spark, f"{tables_dir.rstrip('/')}/{DEALS}.parquet")
    streams.open_deal_summary_stream(spark, stream, base, checkpoint)
    return streams.read_summary(spark, base)


def deal_activity_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deal updates per carrier from the streamed feed, late versions set aside."""
    from towerlens.streaming import deals as streams

    ensure_checkpoint_dir(spark)
    base, checkpoint = _stream_paths(spark, tables_dir, "deal_activity")
    stream = streams.read_deal_stream(spark, f"{tables_dir.rstrip('/')}/{DEALS}.parquet")
    streams.deal_activity_stream(spark, stream, base, checkpoint)
    return streams.read_activity(spark, base)


def deal_dedup_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deal version written once from the streamed feed."""
    from towerlens.streaming import deals as streams

    ensure_checkpoint_dir(spark)
    table, checkpoint = _stream_paths(spark, tables_dir, "deal_versions")
    stream = streams.read_deal_stream(spark, f"{tables_dir.rstrip('/')}/{DEALS}.parquet")
    streams.deal_dedup_stream(spark, stream, table, checkpoint)
    return spark.read.parquet(table).select(*deal_ops.DEAL_COLUMNS)
