"""Airports, routes and trips used as job parameters, and the defaults for each job."""

from datetime import date, timedelta
from typing import NamedTuple, Self

STOPOVER_DAYS = 2
"""Number of days between the two legs of a trip."""


class Route(NamedTuple):
    """A directed pair of airports."""

    origin: str
    dest: str

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a route such as ``CMI-ORD``, ignoring whitespace around the codes."""
        origin, dest = (code.strip() for code in text.split("-"))
        return cls(origin, dest)


class Leg(NamedTuple):
    """A route on a given date and AM/PM period."""

    origin: str
    dest: str
    flight_date: date
    am_or_pm: str


class Trip(NamedTuple):
    """A two-leg itinerary with a stopover."""

    origin: str
    stopover: str
    dest: str
    start_date: date

    @classmethod
    def parse(cls, text: str) -> Self:
        """Read ``CMI-ORD-LAX@2008-03-04``, ignoring spaces around the parts."""
        airports, date_str = text.split("@")
        origin, stopover, dest = (code.strip() for code in airports.split("-"))
        return cls(origin, stopover, dest, date.fromisoformat(date_str.strip()))

    def legs(self) -> tuple[Leg, Leg]:
        """Return the outbound morning leg and the onward afternoon leg."""
        onward_date = self.start_date + timedelta(days=STOPOVER_DAYS)
        return (
            Leg(self.origin, self.stopover, self.start_date, "AM"),
            Leg(self.stopover, self.dest, onward_date, "PM"),
        )


# Default lookups for the batch jobs.
SERVED_ORIGINS = ("CMI", "BWI", "MIA", "LAX", "IAH", "SFO")
SERVED_ROUTES = (
    Route("CMI", "ORD"),
    Route("IND", "CMH"),
    Route("DFW", "IAH"),
    Route("LAX", "SFO"),
    Route("JFK", "LAX"),
    Route("ATL", "PHX"),
)
SERVED_TRIPS = (
    Trip("CMI", "ORD", "LAX", date(2008, 3, 4)),
    Trip("JAX", "DFW", "CRP", date(2008, 9, 9)),
    Trip("SLC", "BFL", "LAX", date(2008, 4, 1)),
    Trip("LAX", "SFO", "PHX", date(2008, 7, 12)),
    Trip("DFW", "ORD", "DFW", date(2008, 6, 10)),
    Trip("LAX", "ORD", "JFK", date(2008, 1, 1)),
)

# Default watchlists for the streaming jobs.
WATCHED_ORIGINS = ("SRQ", "CMH", "JFK", "SEA", "BOS")
WATCHED_ROUTES = (
    Route("LGA", "BOS"),
    Route("BOS", "LGA"),
    Route("OKC", "DFW"),
    Route("MSP", "ATL"),
)
WATCHED_TRIPS = (
    Trip("BOS", "ATL", "LAX", date(2008, 4, 3)),
    Trip("PHX", "JFK", "MSP", date(2008, 9, 7)),
    Trip("DFW", "STL", "ORD", date(2008, 1, 24)),
    Trip("LAX", "MIA", "LAX", date(2008, 5, 16)),
)
