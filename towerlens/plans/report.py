"""The enriched vacancy report and the reports derived from it.

Every feed is reduced to one row per site before it meets the vacancy list, then joined
on site_no with a left join, so enrichment never multiplies or drops report rows. The
per-site reductions are partial aggregates; all joins share the site_no key, so the
report rows are shuffled once and each feed once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.config import (
    ACTIVE_FLAG,
    CARRIER_DEAL_FLAGS,
    CLOSED_DEAL_STATUSES,
    DEFAULT_EXPORT_DATE,
    DEMAND_COLUMNS,
    FINANCIAL_MEASURES,
    NEARBY_OWNER_COLUMNS,
    NULL_TOKENS,
    REPORT_DROPPED_COLUMNS,
    SEARCH_RADIUS_MILES,
)
from towerlens.functions.dates import format_report_date, is_null_token
from towerlens.functions.text import carriers_with_need, shows_need
from towerlens.operators.deals import COUNTED_COLUMNS, deal_summary, open_deals
from towerlens.operators.decom import latest_decom
from towerlens.operators.dedup import first_per_key
from towerlens.operators.filters import is_open_deal, require_start_date
from towerlens.operators.proximity import nearest_per_owner, pivot_nearby, radius_join, search_requests
from towerlens.operators.scan import rank_in_group
from towerlens.plans.vacancy import vacancy_list
from towerlens.sources.snapshots import latest_snapshot
from towerlens.sources.tables import ORDER_COL, for_export


@dataclass(frozen=True)
class Exports:
    """The seven raw exports, as read by :func:`towerlens.sources.tables.read_table`."""

    sites: DataFrame
    leases: DataFrame
    deals: DataFrame
    demand: DataFrame
    decom: DataFrame
    financials: DataFrame
    towers: DataFrame


def first_row_per_site(rows: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """One row per site: a row of unknown status first, then the earliest in site storage order."""
    order = [~is_null_token("status_of_progress", tokens)]
    if ORDER_COL in rows.columns:
        order.append(F.col(ORDER_COL))
    return first_per_key(rows, ["site_no"], order)


def report_columns(rows: DataFrame, dropped: tuple[str, ...] = REPORT_DROPPED_COLUMNS) -> DataFrame:
    """Remove working and contact columns; every other column is kept."""
    return rows.drop(*dropped)


def attach_deals(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Add open-deal count and carrier flags; sites without open deals get 0 and false."""
    names = ["deals_in_progress", *[n for n, _ in CARRIER_DEAL_FLAGS]]
    joined = _left_join(rows, summary.select("site_no", *names), names)
    defaults = {"deals_in_progress": F.expr("coalesce(deals_in_progress, CAST(0 AS BIGINT))")}
    defaults.update({n: F.expr(f"coalesce({n}, false)") for n, _ in CARRIER_DEAL_FLAGS})
    return joined.withColumns(defaults)


def _left_join(rows: DataFrame, per_site: DataFrame, added: list[str]) -> DataFrame:
    """rows left-joined on site_no with one-row-per-site columns, keeping rows' column order."""
    columns = rows.columns
    joined = rows.join(per_site, "site_no", "left")
    if columns and columns[0] == "site_no":
        return joined
    return joined.select(*columns, *added)


def first_demand_per_site(demand: DataFrame) -> DataFrame:
    """The first carrier-demand row of each site in storage order."""
    slim = demand.select("site_no", *DEMAND_COLUMNS, *([ORDER_COL] if ORDER_COL in demand.columns else []))
    order = [F.col(ORDER_COL)] if ORDER_COL in demand.columns else [F.lit(0)]
    return first_per_key(slim, ["site_no"], order).drop(ORDER_COL)


def attach_demand(rows: DataFrame, demand: DataFrame) -> DataFrame:
    """Add the six TLUP and need columns of the site's first demand row; nulls when none."""
    return _left_join(rows, first_demand_per_site(demand), list(DEMAND_COLUMNS))


def attach_decom(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Add decom_status, decom_project_status and decom_date of the site's latest project."""
    cols = ["decom_status", "decom_project_status", "decom_date"]
    return _left_join(rows, latest.select("site_no", *cols), cols)


def first_financials_per_site(latest_download: DataFrame) -> DataFrame:
    """The first row of each site in the newest download, in storage order."""
    cols = ["tcf_status", *FINANCIAL_MEASURES]
    slim = latest_download.select(
        F.col("tower_number").alias("site_no"), *cols, *([ORDER_COL] if ORDER_COL in latest_download.columns else [])
    )
    order = [F.col(ORDER_COL)] if ORDER_COL in latest_download.columns else [F.lit(0)]
    return first_per_key(slim, ["site_no"], order).drop(ORDER_COL)


def attach_financials(rows: DataFrame, latest_download: DataFrame) -> DataFrame:
    """Add tcf_status and the fifteen measures of the site's first row in the newest download."""
    cols = ["tcf_status", *FINANCIAL_MEASURES]
    return _left_join(rows, first_financials_per_site(latest_download), cols)


def attach_nearby(rows: DataFrame, pivot: DataFrame, owners=NEARBY_OWNER_COLUMNS) -> DataFrame:
    """Add the nearest tower names of the three major owner groups; nulls when none."""
    cols = [c for _, c in owners]
    return _left_join(rows, pivot.select("site_no", *cols), cols)


def nearby_towers(
    sites_of_export: DataFrame,
    towers: DataFrame,
    radius_miles: float = SEARCH_RADIUS_MILES,
    only_sites: DataFrame | None = None,
) -> DataFrame:
    """pivot_nearby of the sites of one export, optionally only of the keys in ``only_sites``.

    Each site searches from its first row in storage order; restricting the requests to
    the keys that need an answer leaves every answer unchanged and shrinks the join.
    """
    requests = search_requests(sites_of_export, radius_miles)
    if only_sites is not None:
        requests = requests.join(only_sites.select("site_no").distinct(), "site_no", "left_semi")
    return pivot_nearby(nearest_per_owner(radius_join(requests, towers, radius_miles)))


def report_rows(vacancies: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """One dated row per vacant site, with working and contact columns kept for the requests."""
    return require_start_date(first_row_per_site(vacancies, tokens))


def vacancy_report(
    exports: Exports, export_date: dt.date = DEFAULT_EXPORT_DATE, radius_miles: float = SEARCH_RADIUS_MILES, lease_pick: str = "latest"
) -> DataFrame:
    """The dated vacancy report of one export, ordered by site_no.

    Vacant sites with duration, cut to one row per site and to sites with a start date;
    then open deals, carrier need, the latest decommission project, the newest
    financials and the nearest high-rent towers. Long working columns go before anything is
    joined; the site name stays for :func:`search_requests_of`, and :func:`report_view`
    removes it. ``lease_pick`` is that of :func:`towerlens.plans.vacancy.vacancy_list`.
    """
    sites = for_export(exports.sites, export_date)
    leases = for_export(exports.leases, export_date)
    # One export: keyed by site alone, so the per-site pick reuses the join partitioning.
    vacancies = vacancy_list(sites, leases, export_date, lease_pick=lease_pick, keys=("site_no",))
    rows = report_rows(vacancies.drop(*[c for c in REPORT_DROPPED_COLUMNS if c != "site_name"]))
    return enrich(rows, exports, export_date, sites, radius_miles)


def enrich(rows: DataFrame, exports: Exports, export_date: dt.date, sites_of_export: DataFrame, radius_miles: float = SEARCH_RADIUS_MILES) -> DataFrame:
    rows = attach_deals(rows, deal_summary(open_deals(exports.deals, export_date, columns=COUNTED_COLUMNS)))
    rows = attach_demand(rows, exports.demand)
    rows = rows.withColumn("carriers_with_need", carriers_with_need())
    rows = attach_decom(rows, latest_decom(exports.decom))
    rows = attach_financials(rows, latest_snapshot(exports.financials))
    rows = attach_nearby(rows, nearby_towers(sites_of_export, exports.towers, radius_miles, only_sites=rows))
    return rows


def report_view(report: DataFrame, ordered: bool = True) -> DataFrame:
    """The report's published columns: working columns removed, dates as MM/dd/yyyy text.

    ``ordered`` sorts by site_no; a table write does not need the order and skips it.
    """
    out = report_columns(report).drop(ORDER_COL)
    out = out.withColumns(
        {
            "tenant_termination_date": format_report_date(F.col("tenant_termination_date")),
            "vacancy_date": format_report_date(F.col("vacancy_date")),
        }
    )
    return out.orderBy(F.col("site_no").asc_nulls_last()) if ordered else out


def search_requests_of(report: DataFrame, radius_miles: float = SEARCH_RADIUS_MILES) -> DataFrame:
    """Radius search requests for the report's sites, from the same site rows the report kept."""
    return report.select(
        F.col("site_no").alias("site_number"),
        "site_name",
        "latitude",
        "longitude",
        F.lit(float(radius_miles)).alias("radius"),
    )


# Carriers of the opportunity report: name, need column, TLUP column, open-deal flag.
OPPORTUNITY_CARRIERS: tuple[tuple[str, str, str, str], ...] = (
    ("AT&T", "att_overall_need", "att_tlup", "att_in_progress_deal"),
    ("T-Mobile", "tmo_overall_need", "tmo_tlup", "tmobile_in_progress_deal"),
    ("Verizon", "vzw_overall_need", "vzw_tlup", "verizon_in_progress_deal"),
)


def carrier_opportunities(report: DataFrame) -> DataFrame:
    """(site, carrier) pairs where the carrier shows need but has no open deal: leasing prospects."""
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("carrier"),
                F.col(need).alias("overall_need"),
                F.col(tlup).cast("double").alias("tlup"),
                F.col(flag).alias("has_deal"),
            )
            for name, need, tlup, flag in OPPORTUNITY_CARRIERS
        ]
    )
    exploded = report.select("site_no", "vacancy_months", F.explode(entries).alias("e"))
    return exploded.where(shows_need(F.col("e.overall_need")) & ~F.coalesce(F.col("e.has_deal"), F.lit(False))).select(
        "site_no", F.col("e.carrier").alias("carrier"), F.col("e.overall_need").alias("overall_need"), F.col("e.tlup").alias("tlup"), "vacancy_months"
    )


# Whole years after which a vacant site may be worth removing.
PROSPECT_YEARS = 5


def decommission_prospects(report: DataFrame, projects: DataFrame, least_years: int = PROSPECT_YEARS) -> DataFrame:
    """Report sites long vacant, with no open deal, no carrier need and no decommission project
    of any status, ranked by monthly operating cost within their state (unknown cost last)."""
    known = projects.select(F.col("site_number").alias("site_no")).distinct()
    idle = report.where((F.col("vacancy_years") >= least_years) & (F.col("deals_in_progress") == 0) & (F.col("carriers_with_need") == 0))
    prospects = idle.join(known, "site_no", "left_anti").select(
        "state_province", "site_no", "monthly_site_operating_expenses", "vacancy_date", "vacancy_years"
    )
    ranked = rank_in_group(prospects, "state_province", "monthly_site_operating_expenses", "cost_rank")
    return ranked.select("state_province", "cost_rank", "site_no", "monthly_site_operating_expenses", "vacancy_date", "vacancy_years")


def removed_sites_still_costing(latest: DataFrame, latest_download: DataFrame, leases: DataFrame, as_of: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Sites whose land was restored by ``as_of`` after their latest decommission project, but which
    still have operating expenses: contracts to end. ``latest`` has one project for each site."""
    restored = latest.withColumn("restored_date", F.to_date("decom_date")).where(F.col("restored_date") <= F.lit(as_of))
    costs = first_financials_per_site(latest_download).where("monthly_site_operating_expenses > 0")
    active = leases.where(F.col("is_active") == F.lit(ACTIVE_FLAG)).groupBy("site_no").agg(F.count_distinct("lease_no").alias("active"))
    return restored.join(costs, "site_no").join(active, "site_no", "left").select(
        "site_no",
        "project_id",
        "restored_date",
        F.datediff(F.lit(as_of), "restored_date").cast("bigint").alias("days_since_restored"),
        "monthly_site_operating_expenses",
        "monthly_ground_rent",
        F.coalesce("active", F.lit(0).cast("bigint")).alias("active_leases"),
    )


def second_tracker_deals(report: DataFrame, tracked: DataFrame, as_of: dt.date = DEFAULT_EXPORT_DATE) -> DataFrame:
    """Vacant sites of ``report`` with open deals in the second tracker's downloads (``tracked``, of
    :func:`towerlens.sources.deal_exports.ingest_deal_exports`), beside the report's own count.

    A deal listed in several downloads counts as in the newest; one without a number is its own.
    """
    moment = F.regexp_extract("file_name", "([0-9]{1,2}_[0-9]{1,2}_[0-9]{4}, [0-9]{1,2}_[0-9]{1,2}_[0-9]{1,2} [AP]M)", 1)
    taken_at = F.coalesce(F.try_to_timestamp(moment, F.lit("M_d_yyyy, h_m_s a")).cast("timestamp_ntz"), F.col("export_date").cast("timestamp_ntz"))
    known = tracked.where(F.col("export_date") <= F.lit(as_of))
    # Deals without a number are told apart by where they stand.
    own = F.when(F.col("deal_number").isNull(), F.struct("file_id", "record_no"))
    deal = F.struct(F.col("site_no").alias("site_number"), "deal_status", "reporting_relationship")
    newest = known.groupBy("deal_number", own.alias("own")).agg(F.max_by(deal, F.struct(taken_at.alias("at"), "file_id", "record_no")).alias("deal")).select("deal.*")
    summary = deal_summary(newest.where(is_open_deal(F.col("deal_status"), CLOSED_DEAL_STATUSES)))
    flags = [F.col(f"tracked.{name}").alias(name.replace("in_progress", "tracker")) for name, _ in CARRIER_DEAL_FLAGS]
    joined = report.select("site_no", "deals_in_progress").join(summary.select("site_no", F.struct("*").alias("tracked")), "site_no")
    return joined.select("site_no", "deals_in_progress", F.col("tracked.deals_in_progress").alias("tracker_deals"), *flags)


def vacant_cost_by_market(report: DataFrame) -> DataFrame:
    """Monthly operating cost and cash flow tied up in vacant sites, per state or province."""
    opex = F.col("monthly_site_operating_expenses")
    return report.groupBy("state_province").agg(
        F.count(F.lit(1)).alias("vacant_sites"),
        F.sum(opex).cast("decimal(28,2)").alias("monthly_opex"),
        F.sum("monthly_site_tcf").cast("decimal(28,2)").alias("monthly_tcf"),
        F.count(F.when(opex.isNull(), F.lit(1))).alias("sites_without_financials"),
    )


def vacancy_summary(report: DataFrame) -> DataFrame:
    """Vacant sites by status and whole years vacant, with deal, need and decommission coverage."""
    return report.groupBy("vacancy_status", "vacancy_years").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count(F.when(F.col("deals_in_progress") > 0, F.lit(1))).alias("sites_with_open_deals"),
        F.count(F.when(F.col("carriers_with_need") > 0, F.lit(1))).alias("sites_with_need"),
        F.count(F.when(F.col("decom_status").isNotNull(), F.lit(1))).alias("sites_with_decom"),
    )
