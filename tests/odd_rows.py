"""Synthetic edge-case rows to append to the supplied tables. Many are deliberately malformed."""

import random
from datetime import date, datetime, timedelta

from tests.building import (
    TABLE_SCHEMAS,
    STATIONS,
    make_flight,
    make_airport_hour,
    make_html_table,
    observation,
    make_report_page,
    read_rows,
)

NAN = float("nan")


def make_edge_case_flights(rng: random.Random) -> list[dict]:
    hhmm_times = [
        0,
        5,
        130,
        235,
        330,
        1275,
        930.5,
        -1,
        -150.5,
        2359,
        2400,
        2401,
        NAN,
        None,
    ]
    # Cover both DST transitions, month and year boundaries, and plausible-looking but invalid dates.
    days = [
        "2023-03-12",
        "2023-11-05",
        "2023-04-30",
        "2023-12-31",
        "2023-02-30",
        "2023-5-1",
        "2023-05-01 ",
        None,
    ]
    rows = [make_flight(day, hhmm) for day in days for hhmm in hhmm_times]
    rows += [
        make_flight(origin=a, dest=b)
        for a in ["AAA", "aaa", "AAA\n", None]
        for b in ["AAA", "BBB", " BBB", None]
    ]
    rows += [
        make_flight(airline=code, tail_number=code)
        for code in ["", " q1", "Q1\t", 'Q"1', "Q,1", "Q\r\n1", "É1", None]
    ]
    rows += [
        make_flight(airline=code, tail_number=code)
        for code in ["\\N", "\\\\N", "\\N ", "N", "\\"]
    ]
    rows += [
        make_flight(cancelled=a, diverted=b)
        for a in [0, 1, 2, NAN, None]
        for b in [0, 1, None]
    ]
    rows += [
        make_flight(dep_del15=a, arr_del15=b, dep_delay=a)
        for a in [1, 2, NAN, None]
        for b in [0, 1, NAN]
    ]
    rows += [
        make_flight(flight_year=None),
        make_flight("2021-07-01", flight_year=2021, origin="BBB", dep_del15=None),
    ]
    rows += [
        make_flight(
            clock=rng.randrange(24) * 100 + rng.randrange(60),
            dep_del15=rng.choice([0, 0, 1]),
            dep_delay_minutes=rng.choice([-3, 0, 0, 7, 15, 60, 900, NAN]),
        )
        for _ in range(150)
    ]
    # Simulate data skew: duplicates of one flight make up about a third of the table.
    return rows + [make_flight(flight_number=7, dep_delay_minutes=0)] * 1400


def make_edge_case_airport_hours(rng: random.Random) -> list[dict]:
    rows = [
        make_airport_hour(
            h,
            day,
            scheduled_arrivals=rng.choice([-1, 0, 5, 5, 9, None]),
            avg_taxi_in_delay=rng.choice([1.5, 4, NAN]),
        )
        for day in [
            "2023-03-11",
            "2023-03-12",
            "2023-05-01",
            "2023-11-05",
            "2023-12-31",
        ]
        for h in range(24)
        if h not in (5, 6)
    ]
    rows += [
        make_airport_hour(12),
        make_airport_hour(13, airport="aaa"),
        make_airport_hour(14, airport=None),
        make_airport_hour(15, airport="BBB"),
        make_airport_hour(3, "2023-13-01"),
    ]
    rows += [
        make_airport_hour(h, ds_airport="BBB", airport="BBB") for h in [1, 2, 5, 24]
    ]
    rows += [
        make_airport_hour(
            h, "2024-01-01", ds_airport="BBB", ds_year=2024, airport="\tbbb"
        )
        for h in [24, 0, 3]
    ]
    return rows + [
        make_airport_hour(h, None, ds_airport="007", airport=None) for h in [5, None]
    ]


def make_edge_case_observations(rng: random.Random) -> list[dict]:
    def sample_reading(*values):
        return rng.choice(
            [*values, *values, None, None, None, "M", "45s", "1d", "NaN", ""]
        )

    start_times = [
        datetime(2023, 3, 12),
        datetime(2023, 4, 30, 22),
        datetime(2023, 11, 5),
        datetime(2023, 12, 31, 20),
    ]
    rows = [
        observation(
            (
                start + timedelta(minutes=step * 41 + rng.choice([0, 0, 0.5, -41, 100]))
            ).isoformat(),
            dry_bulb=sample_reading("40", " 55 ", "-3.5", "6e1"),
            precipitation=sample_reading("T", "0.00T", "t", "0.00", "0.25", "-1"),
            weather_type=rng.choice(
                [None, None, "-ra:02 br", "TSRA", "FZFG", "SN_", "éRA", "SH|DZ"]
            ),
            humidity=sample_reading("50", "100", "130"),
            visibility=sample_reading("1.99", "2", "5.00", "8", "10"),
            wind_direction=sample_reading("0", "90", "180", "270", "350", "VRB"),
            wind_speed=sample_reading("0", "10", "-4"),
        )
        for start in start_times
        for step in range(40)
    ]
    rows += [
        observation(timestamp)
        for timestamp in ["unknown", "2023-05-01 10:00:00", "2023-05-01T24:00:00"]
    ]
    rows += [
        observation(station="1"),
        observation(humidity=None),
        observation(station="002", humidity="*"),
    ]
    return rows + [observation("2023-05-01T08:30:00", dry_bulb="41")] * 400


def make_edge_case_flight_files() -> list[dict]:
    header = "Year,FlightDate,Origin,Dest,OriginCityName,DepDelay,Flight_Number_Reporting_Airline,"
    records = [
        '2021,2021-01-01,AAA,BBB,"Made, ""Up""",1d,77.00,',
        '"2021",2021-02-30,"AAA","AAA","", 4.5 ,7.5,surplus,more',
        "",
        "2021.0,NA,AAA,BBB,None,-INF,3000000000",
        "2021,,aaa,BBB",
        '2021,n/a, AAA,ZZZ,True,"1,204.00",+1e2',
    ]
    csv_by_path = {
        "2021/m_10/b.csv": "\n".join([header, *records]),
        "2021/m_2/b.csv": "\ufeff" + "\r\n".join([header, *reversed(records), ""]),
        "2021/M_02/deeper/b.csv": header,
        "2021/earlier_extract.csv": "Other,Header\n1,2",
        "2022/m_1/a.csv": "",
        "2022/m_1/b.csv": "Dest,Origin,Year\nAAA,BBB,2022\n",
        "2022/m_1/c.csv": "year,Origin,Dest\n2022,AAA,BBB\n",
        "2022/m_1/d.csv": "\nYear,Origin,Dest\n2022,AAA,BBB\n",
    }
    return [
        {"file_path": file_path, "csv_text": text}
        for file_path, text in csv_by_path.items()
    ]


def make_edge_case_weather_files() -> list[dict]:
    records = ['2021-01-01T00:51:00,"Made, ""Up""",41N, 45s,7', "", "NA,x,1"]
    records += ["soon,None, -0.0 ,M,1,surplus", ",,,", "x"]
    csv_by_path = {
        "2021/00000000001.csv": "\ufeff"
        + "\r\n".join(["DATE,NAME,LATITUDE,HourlyVisibility,DATE", *records]),
        "2022/00000000001.csv": "NAME,Date\nx,2022-01-01T00:51:00\n",
        "2021/00000000002.csv": "",
        "2021/0000000003.csv": "DATE\nsoon",
        "2021/old/00000000001.csv": "DATE\nsoon",
    }
    return [
        {"file_path": file_path, "csv_text": text}
        for file_path, text in csv_by_path.items()
    ]


def make_edge_case_report_pages() -> list[dict]:
    headers = [
        "Scheduled<br>Arrivals",
        "Hour",
        "",
        "Unnamed: 3",
        "Scheduled Departures",
        "Scheduled Departures",
    ]
    rows = [
        ["1,204", 0, "x", "y", 5, 6],
        ["N/A", "1.5"],
        [],
        ["<b>7</b>", "&nbsp;2", "", "", "3e9"],
        [9, "Total :"],
    ]
    report = make_html_table(headers, rows)
    headerless_table = (
        "<table>"
        + "<tr><td>a</td><td>b &amp; c</td><td colspan=2></td></tr>" * 10
        + "</table>"
    )
    pages = {
        "AAA_2023-05-01.html": report,
        "AAA_2023-05-02.html": "<p>No  records\r\nFOUND</p><p>Session\n Expired</p>"
        + report,
        "AAA_2023-05-03.html": make_html_table(["a", "b"], [[1, 2]])
        + report
        + make_html_table(headers, [[1, 1]]),
        "AAA_2023-05-04.html": headerless_table,
        "AAA_2023-05-05.html": make_html_table(headers, []) + "<table></table>",
        "AAA_2023-05-06.html": "",
        "AAA_2023-05-07.html": make_html_table(["Hour"], [["Total :"]]),
        "AAA_2023-02-30.html": report,
        "aaa_2023-05-08.html": report,
    }
    saved_at = datetime(2025, 3, 9, 2, 30)
    revised_page = make_report_page(
        "other/raw_html/AAA_2023-05-01.html",
        make_html_table(headers, [[1, 0], [2, 0]]),
        saved_at,
    )
    return [
        *[
            make_report_page(f"odd/raw_html/{name}", html)
            for name, html in pages.items()
        ],
        revised_page,
    ]


def make_edge_case_report_runs() -> list[dict]:
    runs = [
        ("odd", "\taaa ", date(2023, 5, 1), date(2023, 5, 9), True),
        ("other", "AAA", date(2023, 5, 1), date(2023, 5, 3), False),
        ("unstarted", "B2B2", date(2023, 3, 11), date(2023, 3, 13), False),
        ("reversed", "AAA", date(2023, 5, 2), date(2023, 5, 1), True),
        ("nameless", None, date(2023, 5, 2), date(2023, 5, 1), True),
    ]
    return [dict(zip(TABLE_SCHEMAS["report_runs"].names, run)) for run in runs]


def read_tables_with_edge_cases(input_dir: str) -> dict[str, list[dict]]:
    """Read every table in `input_dir` and append its edge-case rows.

    The appended rows have widely spaced `src_seq` values so that one airport-year spans many processing blocks.
    """
    rng = random.Random(7)
    edge_cases_by_table = {
        "flights": make_edge_case_flights(rng),
        "airport_hours": make_edge_case_airport_hours(rng),
        "weather_obs": make_edge_case_observations(rng),
        "flight_files": make_edge_case_flight_files(),
        "weather_files": make_edge_case_weather_files(),
        "report_pages": make_edge_case_report_pages(),
        "report_runs": make_edge_case_report_runs(),
        "stations": STATIONS,
    }
    return {
        table: read_rows(input_dir, table)
        + [{**row, "src_seq": 10**6 + 6_000 * i} for i, row in enumerate(rows)]
        for table, rows in edge_cases_by_table.items()
    }
