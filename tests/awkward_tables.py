"""Small edge-case tables for tests. All rows, including the corrupt ones, are synthetic.

Values are sampled from short lists so that ties and exact boundary values are common.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import date_int, readings

NAN = float("nan")
INT_MAX = 2**31 - 1

# Invalid date strings that a lenient parser might accept.
INVALID_DATES = [
    None,
    "",
    "20230229",
    "20240230",
    "20241301",
    "20240100",
    "00000101",
    "15000229",
    "2024-03-01",
    "240301",
    " 20240301",
    "20240301 ",
    "2024031 ",
    "2024031T",
    "20240301\n",
    "+2024031",
    "２０２４０３０１",
    "unknown",
]

# Valid dates that do not exist in some calendars or time zones.
EDGE_CASE_DATES = ["00010101", "15821010", "20111230", "20240229", "99991231"]

POSITIONS = {
    "A": (10.0, 179.9),
    "B": (10.1, -179.9),
    "C": (10.0, 180.0),
    "D": (10.0, -180.0),
    "E": (10.0, 179.9),
    "a": (9.9, 179.7),
    "A ": (10.6, 179.5),
    "": (10.2, -179.6),
    "pole": (90.0, 0.0),
    "pole2": (90.0, 77.0),
    "near pole": (89.6, -120.0),
    "south": (-90.0, 10.0),
    "Ünï": (-0.1, -0.1),
    "😀": (0.1, 0.1),
    "￿": (0.0, 0.0),
    "flat": (-10.0, 20.0),
    "lost": (None, 3.0),
    "nan": (NAN, NAN),
    "off": (-999.9, -999.9),
    "half": (45.0, 200.0),
}

# Blank and malformed lines that the CSV reader must tolerate.
EDGE_CASE_LINES = [
    "",
    "   ",
    ",,,,,,,",
    ",",
    "A",
    "#A,20240301,TMAX,1,,,S,",
    "A;20240301;TMAX;1;;;S;",
    "station_id,date_int,element,value,m_flag,q_flag,s_flag,obs_time",
    '"A","20240301","TMAX","12","","","S",""',
    'A,20240301,TMIN,3,,,S,"0700,1900"',
    '"A,B",20240301,TMAX,4,,,S,',
    '"",20240301,TMAX,4,,,S,',
    'A,20240301,TMAX,4,"x\\",,S,0700',
    "A,20240301,TMAX,5,, ,S,",
    "A,20240301,TMAX,5,,,S,0700,extra,",
    "A,20240301,TMAX,6",
    " A ,20240301,TMAX,7,,,S, ",
    "A,20240301,TMAX,8,\\,,null,\\N",
    "再送 " * 900,
    "," * 30_000,
    *(
        f"A,20240302,TMAX,{value},,,S,"
        for value in (
            "",
            "+007",
            "-0",
            "12.5",
            " 41",
            "41 ",
            "1e2",
            "--",
            "−17",
            "４１",
            "2147483647",
            "2147483648",
            "-2147483648",
            "000000000000000000009",
            "9" * 40,
        )
    ),
    *(
        f"A,{date_str},TMIN,1,,,S,"
        for date_str in INVALID_DATES + EDGE_CASE_DATES
        if date_str and "\n" not in date_str
    ),
]


def generate_edge_case_tables(seed=7):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    observations = _generate_observations(rng)
    lines = _generate_lines(rng, observations)
    return {
        "observations": observations,
        "observation_lines": lines,
        "deliveries": _generate_deliveries(lines),
        "observation_feed": _generate_feed(rng),
        "daily_weather": _generate_daily_weather(rng),
        "stations": [
            (station, f"{station}, upper", "XX", *position, None)
            for station, position in {**POSITIONS, "silent": (10.05, 179.95)}.items()
        ],
        "element_catalog": [
            ("TMAX", "high", "degC", 10, -100, 350),
            ("TMIN", "low", "degC", 10, None, 100),
            ("PRCP", "rain", "mm", 10, 0, None),
            ("SNOW", "snow", "mm", 0, None, None),
            ("SUNM", "sun", "min", 1, 0, 1440),
            ("tmax", "another high", "degC", 10, None, None),
            ("A.B `c`", "odd name", "none", 1, None, None),
        ],
    }


def _generate_observations(rng):
    start_dates = [
        date(year, month, 27) for year in (2022, 2023) for month in range(1, 13)
    ]
    rows = []
    for station in [*POSITIONS, "unlisted", None]:
        for start_date in start_dates:
            if rng.random() < 0.15:
                continue
            tmax = 0
            for day in (
                date_int(start_date + timedelta(offset)) for offset in range(8)
            ):
                if rng.random() < 0.4:
                    tmax = rng.choice([-1, 0, 101, 150, 250, 251, 349, 350, 351])
                if rng.random() < 0.05:
                    tmax = rng.randrange(352, 420)
                values = {"TMAX": tmax, "TMIN": rng.choice([-151, -1, 0, 0, 101, 150])}
                if station == "flat":
                    values = {"TMAX": 1, "TMIN": -3}
                values["PRCP"] = rng.choice([-5, 0, 0, 0, 9, 10, 250])
                values[
                    rng.choice(["SNOW", "WIND", "tmax", "TMAX ", "A.B `c`", None])
                ] = tmax
                for element, value in values.items():
                    for repeat in range(
                        rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 3])
                    ):
                        jitter = repeat * rng.choice([0, 1]) * (station != "flat")
                        rows.append(
                            (
                                station,
                                day,
                                element,
                                *_generate_measurement(rng, value + jitter),
                            )
                        )
    for date_str in INVALID_DATES + EDGE_CASE_DATES:
        rows += [("A", date_str, "TMAX", 30), ("A", date_str, "TMIN", 10)]
    rows += readings("one day", [[INT_MAX, INT_MAX]], [-INT_MAX - 1], date(2021, 6, 1))
    rows += [(), *rng.sample(rows, 50)]
    rng.shuffle(rows)
    return rows


def _generate_measurement(rng, value):
    return (
        None if rng.random() < 0.02 else value,
        None,
        rng.choice(["X", " ", ""]) if rng.random() < 0.03 else None,
        rng.choice(["S", "s", "", None]),
        rng.choice(["0700", "😀😀", None]),
    )


def _generate_lines(rng, observations):
    base_lines = [
        ",".join("" if field is None else str(field) for field in row)
        for row in observations
        if len(row) == 8 and row[0] in ("A", "a", "Ünï") and row[1] > "20231001"
    ]
    lines = (
        base_lines
        + EDGE_CASE_LINES
        + [line.replace(",0,", ",1,") for line in base_lines[:60]]
    )
    file_names = ["ok.gz", "short.gz", "long.gz", "undeclared.gz", "unannounced.gz"]
    rows = [(rng.choice(file_names), line) for line in lines] + [("blank.gz", " ")]
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _generate_deliveries(lines):
    file_names = [name for _, name, _ in lines]
    declared_counts = {
        "ok.gz": file_names.count("ok.gz"),
        "short.gz": file_names.count("short.gz") + 1,
        "long.gz": file_names.count("long.gz") - 1,
        "undeclared.gz": None,
        "missing.gz": 5,
        "missing and undeclared.gz": None,
        "rightly empty.gz": 0,
    }
    return [
        (name, datetime(2024, 1, 1), count) for name, count in declared_counts.items()
    ]


def _generate_feed(rng):
    # Covers the DST transition on 10 March 2024, when the test time zone skips an hour.
    start_time = datetime(2024, 2, 1, 2)
    days = [date_int(date(2023, 12, 29) + timedelta(offset)) for offset in range(8)]
    frequent_stations = ["A"] * 6 + ["B", "a", "", "flat", "new", None]
    rows = []
    for i in range(900):
        station = rng.choice([*frequent_stations, f"rare{i % 9}"])
        sent_at = start_time + timedelta(
            days=2 * rng.randrange(25),
            hours=rng.choice([0, 0, 1]),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        day = rng.choice(
            INVALID_DATES + EDGE_CASE_DATES if rng.random() < 0.1 else days
        )
        element = rng.choice(["TMAX", "TMAX", "TMIN", "TMIN", "PRCP", "tmax", None])
        value = rng.choice([-151, -152, 0, 1, 101, 351, 500, INT_MAX * (i % 9 == 0)])
        envelope = (7 * i - 99, sent_at, rng.random() < 0.2)
        rows.append(
            (*envelope, station, day, element, *_generate_measurement(rng, value))
        )
        if rng.random() < 0.15:
            rows.append(rng.choice(rows))
    return rows


def _generate_daily_weather(rng):
    rows = []
    row_counts = {
        "A": 400,
        "a": 30,
        "": 80,
        "windless": 60,
        "collinear": 60,
        "dry": 60,
        None: 40,
    }
    for station, row_count in row_counts.items():
        for _ in range(row_count):
            humidity = rng.choice([0, 100, 110, -3, *range(20, 100, 7)])
            wind = {"windless": 7, "collinear": 2 * humidity}.get(
                station, rng.randrange(40)
            )
            rain = (
                0.0
                if station == "dry"
                else max(0, humidity - 60) * rng.choice([0, 0.1, 0.7])
            )
            min_temp = rng.choice([0.1, 0.2, 0.3, -4.5, 17.0])
            is_rainy = rng.random() < humidity / 130
            row = [
                station,
                date(rng.choice([2021, 2023, 2024]), 5, rng.randrange(1, 29)),
                min_temp,
                rng.choice([0.3, 0.2, 0.1, 21.5]),
                humidity,
                (
                    humidity
                    if station == "collinear"
                    else humidity - rng.choice([0, 0, 1, 30])
                ),
                wind,
                wind + 1,
                rain,
                rng.choice(
                    ["Yes"] * 9 + ["yes", "Yes "] if is_rainy else ["No", "", "NA"]
                ),
            ]
            if rng.random() < 0.1:
                row[rng.randrange(1, len(row))] = None
            if rng.random() < 0.03:
                row[rng.choice([2, 3, 8])] = NAN
            rows.append(row)
    rows += rng.sample(rows, 10)
    rows.append(["A", date(2025, 1, 1), 1.0, 2.0, INT_MAX, INT_MAX, 1, 1, 0.0, "No"])
    return [(3 * i - 5, *row) for i, row in enumerate(rows)]
