"""DuckDB SQL fragments used to build the reference SQL for each query.

They share no code with the Spark operators, so the two implementations cross-check each other.
"""

VALID_AIRPORTS_FILTER = "length(origin) = 3 AND length(dest) = 3"
BEST_FLIGHT_ORDER_BY = (
    "arr_delay, am_or_pm, carrier NULLS FIRST, flight_num NULLS FIRST, departure_time"
)
BEST_FLIGHT_KEY = "airport_from, airport_to, given_date, am_or_pm"
AM_THEN_PM = "a.am_or_pm = 'AM' AND b.am_or_pm = 'PM'"
TRIP_COLUMNS = """
    a.carrier AS first_carrier, a.flight_num AS first_flight_num,
    a.departure_time AS first_time, a.arr_delay AS first_delay,
    b.carrier AS second_carrier, b.flight_num AS second_flight_num,
    b.departure_time AS second_time, b.arr_delay AS second_delay,
    a.arr_delay + b.arr_delay AS total_delay"""


def number(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?') THEN {expr}::DOUBLE END"


def day(expr: str) -> str:
    is_iso_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} > '0001'"
    return f"CASE WHEN {is_iso_date} THEN try_cast({expr} AS DATE) END"


def csv_fields(line: str) -> str:
    """Return SQL that parses a CSV line into a list of unquoted fields."""
    return f"""CASE WHEN {line} = '' THEN [] ELSE list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda x: CASE WHEN starts_with(x, '"')
            THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE x END) END"""


def exact_mean(delay: str, clause: str = "") -> str:
    """Return SQL for the mean, summed in integer millionths. ``clause`` may be FILTER or OVER."""
    return f"({_sum_millionths(delay, clause)}::DOUBLE / (1000000 * count({delay}) {clause}))"


def rounded_mean(delay: str) -> str:
    """Return SQL for the mean rounded half away from zero to two decimals, using integer math."""
    total = _sum_millionths(delay)
    count = f"nullif(count({delay}), 0)"
    return f"(sign({total}) * ((abs({total}) + 5000 * {count}) // (10000 * {count})))::DOUBLE / 100"


def top_k(query: str, order_by: str, per: str = "", k: int = 10) -> str:
    partition = f"PARTITION BY {per}" if per else ""
    return f"""
        SELECT *, (row_number() OVER ({partition} ORDER BY {order_by}))::INT AS rank
        FROM ({query}) QUALIFY rank <= {k}"""


def means_per_origin(
    flights: str, key_col: str, delay: str, rounded: bool = True
) -> str:
    """Return SQL for mean ``delay`` by origin and ``key_col`` (``carrier`` or ``airport_to``)."""
    source_col = "dest" if key_col == "airport_to" else key_col
    mean = rounded_mean(delay) if rounded else exact_mean(delay)
    return f"""
        SELECT origin AS airport, {source_col} AS {key_col}, {mean} AS {delay}
        FROM {flights} WHERE {source_col} IS NOT NULL AND {delay} IS NOT NULL GROUP BY 1, 2"""


def top_per_origin(flights: str, key_col: str, rounded: bool = True) -> str:
    means = means_per_origin(flights, key_col, "dep_delay", rounded)
    return top_k(means, f"dep_delay, {key_col}", "airport")


def airport_movements(flights: str) -> str:
    return f"""
        SELECT airport, count(*) AS movements
        FROM (SELECT unnest([origin, dest]) AS airport FROM {flights}) GROUP BY 1"""


def with_time_slots(flights: str) -> str:
    return f"""(
        SELECT *, CASE WHEN sched_dep_time < '1200' THEN 'AM' ELSE 'PM' END AS am_or_pm,
               sched_dep_time[1:2] || ':' || sched_dep_time[3:4] AS departure_time
        FROM {flights} WHERE regexp_full_match(sched_dep_time, '[0-9]{{4}}'))"""


def best_flight_catalogue(flights: str, per_half_day: bool = True) -> str:
    """Return SQL for the best flight per route, date and (by default) AM/PM slot."""
    key = "origin, dest, flight_date" + (", am_or_pm" if per_half_day else "")
    return f"""(
        SELECT origin AS airport_from, dest AS airport_to, flight_date AS given_date, am_or_pm,
               carrier, flight_num, departure_time, arr_delay
        FROM {with_time_slots(flights)} WHERE flight_date IS NOT NULL AND arr_delay IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {BEST_FLIGHT_ORDER_BY}) = 1)"""


def requested_trips(catalogue: str, condition: str = "true") -> str:
    """Return SQL joining trip requests to legs ``a`` and ``b``, filtered by ``condition``."""
    return f"""(
        WITH a AS MATERIALIZED (
            SELECT *, start_date + 2 AS onward_date FROM trip_requests JOIN {catalogue}
              ON airport_from = origin AND airport_to = stopover AND given_date = start_date)
        SELECT DISTINCT request_id, {TRIP_COLUMNS}
        FROM a JOIN {catalogue} b
          ON b.airport_from = stopover AND b.airport_to = dest AND b.given_date = onward_date
        WHERE {condition})"""


def upsert(target: str, changes: str, merge_key: str) -> str:
    return f"""
        WITH changes AS ({changes})
        SELECT * FROM changes
        UNION ALL BY NAME SELECT * FROM {target} ANTI JOIN changes USING ({merge_key})"""


def _sum_millionths(delay: str, clause: str = "") -> str:
    return f"(sum(round({delay} * 1000000)::HUGEINT) {clause})"


def _typed_flight_columns(*positions: int) -> str:
    origin, dest, date, carrier, num, sched, actual, dep, arr = (
        f"f[{pos}]" for pos in positions
    )
    return f"""
        nullif({origin}, '') AS origin, nullif({dest}, '') AS dest, {day(date)} AS flight_date,
        nullif({carrier}, '') AS carrier, nullif({num}, '') AS flight_num,
        nullif({sched}, '') AS sched_dep_time, nullif({actual}, '') AS dep_time,
        {number(dep)} AS dep_delay, {number(arr)} AS arr_delay"""


FLIGHTS = f"""(
    SELECT * REPLACE (CASE WHEN isfinite(dep_delay) THEN dep_delay END AS dep_delay,
                      CASE WHEN isfinite(arr_delay) THEN arr_delay END AS arr_delay)
    FROM flights WHERE {VALID_AIRPORTS_FILTER})"""

RAW_RECORDS = f"""(
    SELECT *, {_typed_flight_columns(12, 18, 6, 9, 11, 24, 25, 26, 37)}
    FROM (SELECT *, {csv_fields("line_text")} AS f FROM ontime_lines))"""
RAW_FLIGHTS = (
    f"(SELECT * FROM {RAW_RECORDS} WHERE len(f) >= 37 AND {VALID_AIRPORTS_FILTER})"
)
RAW_PAYLOAD = (
    "concat_ws(' ', f[12], f[18], f[6], f[9], f[11], f[24], f[25], f[26], f[37])"
)

MESSAGES = f"""(
    SELECT *, {_typed_flight_columns(*range(1, 10))}
    FROM (SELECT *, string_split(payload, ' ') AS f FROM flight_messages))"""
MESSAGE_FLIGHTS = (
    f"(SELECT * FROM {MESSAGES} WHERE len(f) = 9 AND {VALID_AIRPORTS_FILTER})"
)
