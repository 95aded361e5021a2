"""Synthetic edge-case rows for every input table. Some are intentionally malformed."""

import random
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import HEADER_LINE, Flight, zip_bytes

FIRST_ID = 10**12
NAN, INFINITY = float("nan"), float("inf")
AIRPORTS = (
    "CMI",
    "ORD",
    "LAX",
    "BOS",
    "ATL",
    "LGA",
    "ord",
    "A B",
    "QÖZ",
    "Q😀Z",
    "QＡZ",
)
INVALID_AIRPORTS = (None, "", "ORD ", "Old Town")
CARRIERS = ("AA", "aa", "ÅA", "B,", "", None)
TIMES = (
    "0000",
    "0900",
    "1159",
    "1200",
    "2400",
    "9999",
    "705",
    "0900\t",
    "٠٩٠٠",
    "+900",
    None,
)
DAYS = tuple(
    date(2008, 3, 4) + timedelta(days=n)
    for n in (-65, -64, -63, -62, 0, 2, 4, 6, 30, 32)
)
LATE_DAYS = (date(2008, 12, 30), date(2009, 1, 1), date(2031, 7, 1), None)
DELAYS = (
    -14.0,
    -14.0,
    -0.0,
    0.0,
    0.01,
    0.1,
    0.2,
    1.005,
    -2.675,
    7.25,
    NAN,
    INFINITY,
    None,
)
BAD_NUMBERS = ("1e3", "+5", ".5", "5.", " 5", "5d", "-", "Infinity", "٥")
BAD_DATES = (
    "2008-3-4",
    "2007-02-29",
    "2008-03-04 ",
    "0000-01-01",
    "2008-03-04T00:00",
    "20080304",
)


def write_with_edge_cases(source: Path, target: Path) -> None:
    """Copy the input tables from ``source`` to ``target``, appending edge-case rows to each."""
    for name, extra_rows in _build_edge_case_tables().items():
        table = pq.read_table(source / f"{name}.parquet")
        records = [dict(zip(table.column_names, row)) for row in extra_rows]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(combined, target / f"{name}.parquet")


def _build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    flights = list(_generate_edge_case_flights(rng, 2500))
    malformed = [
        *(Flight("BOS", "LGA", dep_delay=text, arr_delay=text) for text in BAD_NUMBERS),
        *(Flight(flight_date=text) for text in BAD_DATES),
    ]
    lines = [
        *(
            flight.raw_line(rng.choice((36, 37, 41, 41, 41, 50)))
            for flight in flights + malformed
        ),
        *(Flight().raw_line()[:length] for length in range(0, 130, 3)),
        *(
            '"',
            '""',
            ",",
            "#" + Flight().raw_line(),
            Flight().raw_line(36) + ',"',
            HEADER_LINE,
        ),
        Flight(carrier="C\\").raw_line(25_000),
    ]
    payloads = [flight.payload() for flight in flights + malformed]
    payloads += [
        None,
        "",
        " " * 8,
        payloads[0] + " ",
        " " + payloads[0],
        *payloads[:50],
    ]
    file_names = ("odd_2008_1.csv", "odd_2008_1.csv.bak", "odd_2007_12.csv")
    midnight = datetime(2008, 3, 5, tzinfo=UTC)
    times = [
        midnight,
        midnight - timedelta(microseconds=1),
        datetime(1969, 12, 31, 9, tzinfo=UTC),
    ]

    def random_airport() -> str | None:
        return rng.choice(AIRPORTS * 3 + INVALID_AIRPORTS)

    def random_date() -> date | None:
        return rng.choice(DAYS + LATE_DAYS)

    halves = ("AM", "PM", "am", None)
    legs = [
        (
            FIRST_ID + n,
            random_airport(),
            random_airport(),
            random_date(),
            rng.choice(halves),
        )
        for n in range(500)
    ]
    trips = [
        (
            FIRST_ID + n,
            random_airport(),
            random_airport(),
            random_airport(),
            random_date(),
        )
        for n in range(1500)
    ]
    catalogue = [
        line for leg in legs for line in _edge_case_catalogue_lines(rng, *leg[1:4])
    ]
    return {
        "flights": flights + flights[:100] + list(_edge_case_network_flights()),
        "ontime_lines": [
            (FIRST_ID + n, file_names[n % 3], n // 3 + 1, line)
            for n, line in enumerate(lines)
        ]
        + [(FIRST_ID - 1, "only_a_header.csv", 1, HEADER_LINE)],
        "flight_messages": [
            (FIRST_ID + n, 0, rng.choice(times), payload)
            for n, payload in enumerate(payloads)
        ],
        "flight_archives": [
            (path, midnight, data) for path, data in _edge_case_archives().items()
        ],
        "result_messages": [
            (FIRST_ID + n, *row) for n, row in enumerate(_edge_case_results())
        ],
        "saved_lines": _assign_line_ids(_EDGE_CASE_SAVED_LINES),
        "export_lines": _assign_line_ids(_EDGE_CASE_EXPORT_LINES),
        "catalogue_lines": [
            (FIRST_ID + n, "odd_catalogue", n + 1, line)
            for n, line in enumerate(catalogue)
        ],
        "served_routes": [
            ("ZZ1", "ZZ2", 1.005),
            ("ZZ2", "ZZ3", None),
            ("Old Town", "", NAN),
        ],
        "served_flights": [
            ("ZZ1", "ZZ2", date(2008, 3, 4), "AM", None, None, None, None)
        ],
        "leg_requests": [
            *legs,
            *legs[:50],
            *((-n, *legs[1][1:]) for n in range(1, 30)),
            (-30, " a", "b ", None, None),
        ],
        "trip_requests": trips + trips[:50],
        "documents": list(enumerate([None, "", " a\r\n\tb  ", "\n"], start=FIRST_ID)),
    }


def _generate_edge_case_flights(rng: random.Random, count: int) -> Iterator[Flight]:
    """Yield random flights with low-cardinality fields so that every kind of tie occurs."""
    for _ in range(count):
        yield Flight(
            *rng.choices(AIRPORTS * 4 + INVALID_AIRPORTS, k=2),
            rng.choice(DAYS * 2 + LATE_DAYS),
            rng.choice(CARRIERS),
            rng.choice(("7", "007", "10", "9", None)),
            *rng.choices(TIMES[:6] * 3 + TIMES, k=2),
            *rng.choices(DELAYS, k=2),
        )


def _edge_case_network_flights() -> Iterator[Flight]:
    """Yield flights forming a long directed path, a self-loop and a disconnected airport pair."""
    for n in range(1, 9):
        yield Flight(
            f"ZZ{n}", f"ZZ{n + 1}", date(2008, 3, 2 + 2 * n), "K1", arr_delay=1.005
        )
    yield Flight("ORD", "ZZ1", date(2008, 3, 4), "K1", dep_delay=4.0, arr_delay=1.005)
    yield Flight("YY0", "YY0", carrier="K2")
    yield Flight("YY1", "YY2", carrier="K3", dep_delay=30.0)
    yield Flight("YY2", "YY1", carrier="K3", dep_delay=-INFINITY, arr_delay=-0.001)


def _edge_case_catalogue_lines(
    rng: random.Random, *route_and_date: object
) -> Iterator[str]:
    """Yield best-flight lines with duplicate keys, tied delays, empty fields and odd whitespace."""
    for _ in range(4):
        key = [
            str(part or "")
            for part in (*route_and_date, rng.choice(("AM", "PM", "PM", "am")))
        ]
        details = [
            *rng.choices(("C1", "7", ""), k=3),
            rng.choice(("1", "1.0", "-2.5", "NaN")),
        ]
        yield rng.choice(["\t"] * 6 + [" ", "\t\t", " \t"]).join(
            map(" ".join, (key, details))
        )


def _edge_case_archives() -> dict[str, bytes]:
    flight = Flight("ZZ1", "ZZ2", arr_delay=2.5).raw_line()
    edge_case_csv = f'{flight}"two\r\nlines"\r\n\r\n""\n\na\rb,,c\\\n{"x" * 200_000}\n"never closed\n'
    return {
        "odd/awkward_2008_13.zip": zip_bytes(
            ("a.csv", edge_case_csv), ("empty.csv", ""), ("B.CSV", "b")
        ),
        "odd/names.zip": zip_bytes(
            ("csv/", ""),
            ("csv/notes.txt", flight),
            ("../../escape.csv", "1"),
            ("_hidden.csv", "2"),
            (f"{'é' * 150}.csv", "3"),
            ("twice.csv", "first"),
            ("twice.csv", "last\nwins"),
        ),
        "odd/damaged.zip": zip_bytes(
            ("sound.csv", f"{flight}{'x' * 5000}\n" * 250),
            ("z.csv", f"{flight}\n".encode() * 9000 + b"caf\xe9"),
            ("checksum.csv", f"{flight}\nBEFORE"),
        ).replace(b"BEFORE", b"AFTER!"),
        "odd/cut_2008_1.zip": zip_bytes(("a.csv", flight))[:-30],
        "odd/nothing_2008_01.zip": b"",
        "odd/upper_2008_1.ZIP": zip_bytes(("a.csv", flight)),
    }


def _edge_case_results() -> Iterator[tuple]:
    base_time = datetime(2030, 1, 1, tzinfo=UTC)
    for topic in ("airport_carrier_departure", "airport_airport_arrival"):
        for payload in (
            "ZZ1 ZZ2 1",
            "ZZ1 ZZ2 -2.5 extra",
            "zz1 X 3",
            " ZZ2 4",
            "ZZ1  5",
            None,
        ):
            yield topic, base_time, payload
        yield topic, base_time - timedelta(microseconds=1), "ZZ1 ZZ2 6"
        yield topic, base_time + timedelta(days=1), "ZZ1 ZZ2 NaN"
    for suffix in (
        "AM C1 7 09:00 1",
        "AM C2 7 9 5 extra",
        "am C3 7 09:00 1",
        "PM  7 13:00 1",
    ):
        yield "best_flights", base_time, f"ZZ1 ZZ2 2008-03-04 {suffix}"
    yield "Best_Flights", base_time, "ZZ1 ZZ2 2008-03-05 AM C1 7 09:00 1"


_EDGE_CASE_SAVED_LINES = {
    "airport_counts": [
        "ZZ1\t999999999999",
        " ZZ1 \t 9 ",
        "ZZ2\t1000000000000",
        "ZZ3\t-5",
        "ZZ4",
    ],
    "airport_airport_arrival": [
        "a b\t1",
        "\ta  b\t2.50 ",
        "a b\tNaN",
        "a b c\t3",
        "a b\t4",
        "",
    ],
    "airport_carrier_departure": [
        "CMI b\t-999",
        "CMI b\t-99",
        "CMI B -99.0",
        "cmi A\t-999",
    ],
    "airport_airport_departure": [
        "LAX Newtown\t-99.125",
        "LAX Newtown\t-1e3",
        "LAX\t-999",
    ],
    "best_flights": [
        "ZZ1 ZZ2 2008-03-04 AM\tC1 7 late 99",
        "ZZ1 ZZ2 2008-03-04 AM\t 7 09:00 1",
        "ZZ1 ZZ2 2008-02-30 AM\tC1 7 09:00 1",
        "ZZ1 ZZ2 2008-03-04 noon\tC1 7 09:00 1",
    ],
}
_EDGE_CASE_EXPORT_LINES = {
    "airport_airport_arrival": [
        *(
            "header,like,1",
            "a,b,1",
            '"a","b",""',
            '"c,d", e ,2',
            'f,g,"',
            'h,i,"3',
            ",b,4",
        ),
        *("a,b,5,", "a,b", "j,k, 6", ""),
    ],
    "best_flights": [
        "ZZ1,ZZ2,2008-03-05,C1,7,09:00,1",
        "ZZ1,ZZ2,2008-03-04,,,11:99,",
        "ZZ1,ZZ2,2008-03-04,C1,7,12:00,-1",
        "ZZ1,ZZ2,2008-03-04,C1,7,,1",
        "ZZ1,ZZ2,2008-03-04,C1,7,9:00,1",
    ],
}


def _assign_line_ids(lines_by_dataset: dict[str, list[str]]) -> list[tuple]:
    lines = [
        (dataset, f"odd_{dataset}", line_no, text)
        for dataset, texts in lines_by_dataset.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [(FIRST_ID + n, *line) for n, line in enumerate(lines)]
