"""Vacancy status and duration of every site at every export date, in one plan.

The vacancy plan is keyed by (export_date, site_no) and measures duration up to each
row's own export date, so all exports run together: no loop over dates, and leases of
one export never meet sites of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from towerlens.plans.vacancy import vacancy_list


def vacancy_history(sites: DataFrame, leases: DataFrame) -> DataFrame:
    """export_date, site_no, vacancy_status, vacancy_date and vacancy_days for every export."""
    rows = vacancy_list(sites, leases, as_of=None)
    return rows.select("export_date", "site_no", "vacancy_status", "vacancy_date", "vacancy_days")


def vacancy_trend(history: DataFrame) -> DataFrame:
    """Per export date and vacancy status: rows, distinct sites, mean and longest vacancy in days."""
    from pyspark.sql import functions as F

    return history.groupBy("export_date", "vacancy_status").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count_distinct("site_no").alias("distinct_sites"),
        F.avg("vacancy_days").alias("mean_vacancy_days"),
        F.max("vacancy_days").alias("longest_vacancy_days"),
    )


# Duration bands of the vacancy trend, in whole years vacant: (label, lowest, highest).
DURATION_BANDS: tuple[tuple[str, int | None, int | None], ...] = (
    ("not yet vacant", None, -1),
    ("under 1 year", 0, 0),
    ("1 to 3 years", 1, 2),
    ("3 to 5 years", 3, 4),
    ("5 years or more", 5, None),
)


def vacancy_duration_bands(history: DataFrame) -> DataFrame:
    """Per export date, status and duration band: vacant-site rows and distinct sites.

    Bands follow whole years vacant (days / 365); every vacancy dated after the export is
    'not yet vacant'.
    """
    from pyspark.sql import functions as F

    years = F.floor(F.col("vacancy_days") / 365)
    band = None
    for label, low, high in DURATION_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (years >= low)
        if high is not None:
            cond = cond & (years <= high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return history.withColumn("duration_band", band).groupBy("export_date", "vacancy_status", "duration_band").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count_distinct("site_no").alias("distinct_sites"),
    )
