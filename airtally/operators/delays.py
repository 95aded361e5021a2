"""Mean delays by carrier, origin and route, and the punctuality rankings built on them.

Early flights count as negative delays, and there is no minimum sample size. Batch results are
rounded to ``scale`` decimals before ranking; streams pass ``scale=None`` and rank exact means. Ties
are broken by ascending carrier or airport code.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from airtally.functions.delays import finite_or_null, mean_from_totals, to_ticks
from airtally.operators.flights import (
    filter_origins,
    filter_routes,
    valid_airports,
    with_known_delay,
)
from airtally.operators.joins import lookup_requests
from airtally.operators.ranking import TOP_K, top_k
from airtally.watchlists import Route

REPORT_SCALE = 2
ROUTE = ("airport", "airport_to")


@dataclass(frozen=True)
class DelayMeasure:
    """Arrival or departure delay, averaged over groups of flights.

    Attributes:
        delay: The flight column to average, also used as the output column name.
        keys: Mapping from each output key column to its source flight column.
    """

    delay: str
    keys: Mapping[str, str]

    def totals(self, flights: DataFrame) -> DataFrame:
        """Count ``flights`` and sum delay ``ticks`` per key. Unlike means, totals are additive."""
        return self._grouped(with_known_delay(flights, self.delay)).agg(
            F.count("*").alias("flights"),
            F.sum(to_ticks(F.col(self.delay))).alias("ticks"),
        )

    def means(self, flights: DataFrame, scale: int | None = REPORT_SCALE) -> DataFrame:
        """Return the ``flights`` count and mean delay for each key that has a known delay."""
        return self.means_of_totals(self.totals(flights), scale)

    def means_of_totals(
        self, totals: DataFrame, scale: int | None = REPORT_SCALE
    ) -> DataFrame:
        mean = mean_from_totals(F.col("ticks"), F.col("flights"), scale)
        return totals.withColumn(self.delay, mean).drop("ticks")

    def means_of_summary(
        self, summary: DataFrame, scale: int | None = REPORT_SCALE
    ) -> DataFrame:
        """Compute ``means`` from the much smaller pre-aggregated output of ``summarize_delays``."""
        totals = self._grouped(summary.where(F.col(f"{self.delay}_flights") > 0)).agg(
            F.sum(f"{self.delay}_flights").alias("flights"),
            F.sum(f"{self.delay}_ticks").alias("ticks"),
        )
        return self.means_of_totals(totals, scale)

    def _grouped(self, df: DataFrame) -> GroupedData:
        for source in self.keys.values():
            df = df.where(F.col(source).isNotNull())
        return df.groupBy(
            *(F.col(source).alias(name) for name, source in self.keys.items())
        )


CARRIER_ARRIVAL = DelayMeasure("arr_delay", {"carrier": "carrier"})
ORIGIN_CARRIER_DEPARTURE = DelayMeasure(
    "dep_delay", {"airport": "origin", "carrier": "carrier"}
)
ROUTE_DEPARTURE = DelayMeasure("dep_delay", {"airport": "origin", "airport_to": "dest"})
ROUTE_ARRIVAL = DelayMeasure("arr_delay", {"airport": "origin", "airport_to": "dest"})
ROUTE_CARRIER_ARRIVAL = DelayMeasure(
    "arr_delay", {**ROUTE_ARRIVAL.keys, "carrier": "carrier"}
)


def summarize_delays(flights: DataFrame) -> DataFrame:
    """Pre-aggregate both delays per route and carrier, so multiple measures can share one scan."""
    totals = [F.count("*").alias("flights")]
    for name in ("dep_delay", "arr_delay"):
        delay = finite_or_null(F.col(name))
        totals.append(F.count(delay).alias(f"{name}_flights"))
        totals.append(F.sum(to_ticks(delay)).alias(f"{name}_ticks"))
    return valid_airports(flights).groupBy("origin", "dest", "carrier").agg(*totals)


def top_carriers(
    means: DataFrame, k: int = TOP_K, per: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` carriers with the lowest mean arrival delay, overall or per group."""
    return top_k(means, ["arr_delay", "carrier"], k, per)


def top_per_origin(means: DataFrame, ranked: str, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most punctual ``ranked`` values (``carrier`` or ``airport_to``) per airport."""
    return top_k(means, ["dep_delay", ranked], k, per=["airport"])


def top_for_origins(
    means: DataFrame, origins: Iterable[str], ranked: str, k: int = TOP_K
) -> DataFrame:
    """Apply ``top_per_origin`` to the given origins only."""
    return top_per_origin(filter_origins(means, origins, "airport"), ranked, k)


def lookup_routes(means: DataFrame, routes: Iterable[Route]) -> DataFrame:
    """Return the means for a short list of directed routes, omitting routes without flights."""
    return filter_routes(means, routes, ROUTE)


def lookup_route_delays(means: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to the mean arrival delay from its ``origin`` to its ``dest``.

    The requested airport codes are trimmed before matching.
    """
    trimmed = requests.withColumns({name: F.trim(name) for name in ("origin", "dest")})
    request_keys = valid_airports(trimmed).select("request_id", "origin", "dest")
    matched = lookup_requests(request_keys.toDF("request_id", *ROUTE), means, ROUTE)
    return matched.select("request_id", *ROUTE, "arr_delay")
