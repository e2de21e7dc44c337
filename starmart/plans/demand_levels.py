"""Days on which the demand of a pickup zone changed its level for good."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.star import survivors
from starmart.schemas import PICKUP


def level_breaks(daily: np.ndarray, shortest: int = 14, strictness: float = 3.0) -> list[int]:
    """Positions, after 0, at which the best split of a series of counts begins a new stretch.

    A stretch costs less the better one level describes its days (as for
    Poisson counts). A break costs ``strictness * ln(days)``, and more where
    neighbouring days differ by more than chance, so noise gives no breaks. The
    cheapest split is found exactly: the best last stretch for every day, from the first day on.
    """
    n, mean = len(daily), daily.mean() if len(daily) else 0
    if n < 2 * shortest or not mean:
        return []
    noise = np.square(np.diff(daily)).mean() / 2
    price = strictness * np.log(n) * max(1, noise / mean)
    total = np.concatenate([[0], np.cumsum(daily, dtype=float)])
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = -price
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        trips = total[end] - total[begin]
        stretch = -2 * trips * np.log(np.where(trips > 0, trips, 1) / (end - begin))
        every = cost[begin] + np.where(trips > 0, stretch, 0) + price
        start[end] = every.argmin()
        cost[end] = every[start[end]]
    breaks, at = [], start[n]
    while at:
        breaks.append(int(at))
        at = start[at]
    return breaks[::-1]


def demand_level_breaks(trips: DataFrame, shortest: int = 14, strictness: float = 3.0) -> DataFrame:
    """Zone, first day of the new level and mean trips per day before and after, for each break.

    Counts distinct trips by pickup zone and day, days without trips
    included. Days are those of the file months present, in order; pickups outside their file's
    month and trips without a zone don't count. Each zone's series, one number
    a day, is split in one task; see :func:`level_breaks`. Only the names of the months reach the driver.
    """
    months = sorted(r["file_month"] for r in trips.select("file_month").distinct().collect())
    spans = [pd.period_range(m, m, freq="M")[0] for m in months]
    days = np.concatenate([np.arange(s.start_time.date(), s.end_time.date() + dt.timedelta(1), dtype="datetime64[D]") for s in spans] or [[]])

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        daily = np.zeros(len(days))
        daily[np.searchsorted(days, rows["day"].to_numpy("datetime64[D]"))] = rows["trips"]
        breaks = level_breaks(daily, shortest, strictness)
        levels = [part.mean() for part in np.split(daily, breaks)]
        return pd.DataFrame({
            "location_id": rows["location_id"].iloc[0], "break_date": pd.Series([days[b].item() for b in breaks], dtype=object),
            "level_before": levels[:-1], "level_after": levels[1:],
        })

    kept = survivors(trips).where(F.col("PULocationID").isNotNull() & (F.date_format(PICKUP, "yyyy-MM") == F.col("file_month")))
    counts = kept.groupBy(F.col("PULocationID").alias("location_id"), F.to_date(PICKUP).alias("day")).agg(F.count("*").alias("trips"))
    return counts.groupBy("location_id").applyInPandas(split, "location_id int, break_date date, level_before double, level_after double")
