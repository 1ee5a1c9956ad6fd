"""Daily aggregates that callers write themselves, for batch jobs and streams alike.

An aggregate says how a day's state starts, how values are added to it, how
two states merge and what the result is.  Tasks add up the readings they have and
pass on one small state per sensor and day, so a busy sensor overloads no task.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators import daily

GROUP = ["sensor", "day_end", "family", "kind", "parent"]
GROUP_SCHEMA = "sensor string, day_end timestamp, family string, kind string, parent string"
# Sensors and days whose states a task holds before it passes them on.
HELD_STATES = 100_000


class DailyAggregate(Protocol):
    """What callers write.  States are any values that can be pickled; values may come in any order and grouping."""

    # Whether the results of sub-meters add up to what their meter counted.
    adds_up: bool

    def start(self) -> Any:
        """The state of a day without values."""

    def add(self, state: Any, values: np.ndarray) -> Any:
        """The state with some more of the day's values."""

    def merge(self, one: Any, other: Any) -> Any:
        """The state of the values of both."""

    def result(self, state: Any) -> float:
        """The day's aggregate."""


class Total:
    """The sum of the values."""

    adds_up = True

    def start(self) -> float:
        return 0.0

    def add(self, state: float, values: np.ndarray) -> float:
        return state + float(values.sum())

    def merge(self, one: float, other: float) -> float:
        return one + other

    def result(self, state: float) -> float:
        return state


class OrderedValues:
    """Base of aggregates that need a day's values in order; the state counts each different value."""

    adds_up = False

    def start(self) -> Counter[float]:
        return Counter()

    def add(self, state: Counter[float], values: np.ndarray) -> Counter[float]:
        state.update(values.tolist())
        return state

    def merge(self, one: Counter[float], other: Counter[float]) -> Counter[float]:
        one.update(other)
        return one

    def values(self, state: Counter[float]) -> np.ndarray:
        return np.repeat(sorted(state), [state[value] for value in sorted(state)])


class TrimmedMean(OrderedValues):
    """The mean without the lowest and the highest tenth of the values, rounded down to whole ones."""

    def result(self, state: Counter[float]) -> float:
        values = self.values(state)
        cut = len(values) // 10
        return float(values[cut : len(values) - cut].mean())


class Median(OrderedValues):
    """The middle value, or the mean of the two in the middle."""

    def result(self, state: Counter[float]) -> float:
        return float(np.median(self.values(state)))


def aggregate_days(readings: DataFrame, aggregates: Mapping[str, DailyAggregate]) -> DataFrame:
    """One row per sensor and day with ``total``, the result of the aggregate of the sensor's family.

    ``readings`` are accepted readings of the families in ``aggregates``.
    """
    schema = f"{GROUP_SCHEMA}, state binary"

    def rows(states: dict[tuple, Any]) -> pd.DataFrame:
        found = pd.DataFrame(list(states), columns=GROUP)
        return found.assign(state=[pickle.dumps(state) for state in states.values()])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, Any] = {}
        for batch in batches:
            for key, values in batch.groupby(GROUP, dropna=False)["value"]:
                key = tuple(None if pd.isna(part) else part for part in key)
                aggregate = aggregates[key[2]]
                states[key] = aggregate.add(states[key] if key in states else aggregate.start(), values.to_numpy())
            if len(states) > HELD_STATES:
                yield rows(states)
                states = {}
        if states:
            yield rows(states)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come in order, so a group is complete when the next one begins.
        group, state = None, None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                own, more = row[:-1], pickle.loads(row.state)
                if group is not None and own[:2] == group[:2]:
                    state = aggregates[own[2]].merge(state, more)
                    continue
                if group is not None:
                    done.append((*group, aggregates[group[2]].result(state)))
                group, state = own, more
            yield pd.DataFrame(done, columns=[*GROUP, "total"])
        if group is not None:
            yield pd.DataFrame([(*group, aggregates[group[2]].result(state))], columns=[*GROUP, "total"])

    states = readings.select(*GROUP, "value").mapInPandas(add, schema)
    in_order = states.repartition("sensor", "day_end").sortWithinPartitions("sensor", "day_end")
    return in_order.mapInPandas(merge, f"{GROUP_SCHEMA}, total double")


def metrics_with(accepted: DataFrame, aggregates: Mapping[str, DailyAggregate]) -> DataFrame:
    """All daily metrics, with the caller's aggregates for the sensors of their families.

    Other families keep their means and sums.  Meter differences stay as they
    are, and the residual of a meter is given only if its family's results add up.
    """
    own = F.col("family").isin(list(aggregates)) & (F.col("kind") != "cumulative")
    values = aggregate_days(accepted.filter(own), aggregates)
    stats = daily.daily_stats(accepted.filter(~F.coalesce(own, F.lit(False))))
    no_sum = [family for family, aggregate in aggregates.items() if not aggregate.adds_up]
    adds_up = ~F.coalesce(F.col("family").isin(no_sum), F.lit(False))
    parts = stats.unionByName(values.withColumn("meter_ts", F.lit(None).cast("timestamp")), allowMissingColumns=True).filter(adds_up)
    metric = F.when(F.col("kind") == "event", daily.DAY_MOTION).otherwise(daily.DAY)
    return (
        daily.daily_and_diff(stats)
        .unionByName(daily.metric_rows(values, metric, F.col("total")))
        .unionByName(daily.residuals(daily.counter_diffs(daily.meter_counters(stats.filter(adds_up))), parts))
    )
