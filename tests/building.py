"""Builders for small test source tables. All flights, reports and observations are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gatelag import schemas

TABLE_SCHEMAS = {
    "flights": schemas.FLIGHTS,
    "flight_files": schemas.FLIGHT_FILES,
    "airport_hours": schemas.AIRPORT_HOURS,
    "report_runs": schemas.REPORT_RUNS,
    "report_pages": schemas.REPORT_PAGES,
    "weather_obs": schemas.WEATHER_OBS,
    "weather_files": schemas.WEATHER_FILES,
    "stations": schemas.STATIONS,
}
STATIONS = [{"station": "001", "airport": "AAA"}, {"station": "002", "airport": "BBB"}]


def make_flight(day="2023-05-01", clock=1000.0, **changes) -> dict:
    """Build a row for an on-time, completed flight from AAA to an airport not in `STATIONS`."""
    return {
        "flight_year": 2023,
        "flight_month": 5,
        "flight_date": day,
        "airline": "Q1",
        "flight_number": 1,
        "origin": "AAA",
        "dest": "ZZZ",
        "crs_dep_time": clock,
        "dep_del15": 0.0,
        "arr_del15": 0.0,
        "cancelled": 0.0,
        "diverted": 0.0,
        **changes,
    }


def make_airport_hour(report_hour, day="2023-05-01", **changes) -> dict:
    """Build a row of hourly metrics for airport AAA."""
    return {
        "ds_airport": "AAA",
        "ds_year": 2023,
        "airport": "AAA",
        "report_date": day,
        "report_hour": report_hour,
        "scheduled_departures": 3,
        "scheduled_arrivals": 4,
        **changes,
    }


def observation(time="2023-05-01T10:00:00", **changes) -> dict:
    """Build a weather observation row for AAA's station."""
    return {
        "station": "001",
        "ds_year": 2023,
        "obs_time": time,
        "humidity": "50",
        **changes,
    }


def make_html_table(headers, rows) -> str:
    """Build an HTML report table with a title row above the header row."""
    title = f"<tr><td colspan={len(headers) + 1}>Made-up report</td></tr>"
    html_rows = [
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>"
        for row in [headers, *rows]
    ]
    return (
        f"<table><thead>{title}{html_rows[0]}</thead>{''.join(html_rows[1:])}</table>"
    )


def make_report_page(file_path, html, saved_at=datetime(2025, 1, 1)) -> dict:
    return {"file_path": file_path, "html": html, "saved_at": saved_at}


def read_rows(base_dir, table) -> list[dict]:
    return pq.read_table(
        Path(base_dir, f"{table}.parquet"), columns=TABLE_SCHEMAS[table].names
    ).to_pylist()


def write_tables(base_dir, part="part-0", **tables) -> str:
    """Write a part file to each given table. Other missing tables are created empty, except `stations` (AAA and BBB).

    Rows without a `src_seq` are numbered in input order.
    """
    for name, schema in TABLE_SCHEMAS.items():
        path = Path(base_dir, f"{name}.parquet")
        if name in tables or not path.exists():
            rows = tables.get(name, STATIONS if name == "stations" else [])
            numbered_rows = [
                {"src_seq": seq, **row} for seq, row in enumerate(rows, start=1)
            ]
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(numbered_rows, to_arrow_schema(schema)),
                path / f"{part}.parquet",
            )
    return str(base_dir)


def write_files(base_dir, contents_by_path: dict[str, str]) -> str:
    """Write each text to its path relative to `base_dir`, preserving line endings."""
    for file_path, text in contents_by_path.items():
        Path(base_dir, file_path).parent.mkdir(parents=True, exist_ok=True)
        Path(base_dir, file_path).write_bytes(text.encode())
    return str(base_dir)


def list_data_files(base_dir) -> set[str]:
    """List data files recursively. Spark file names are unique per write, so an unchanged name means no rewrite."""
    return {
        str(path.relative_to(base_dir))
        for path in Path(base_dir).rglob("part-*")
        if "_manifest" not in path.parts
    }


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
