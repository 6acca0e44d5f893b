"""Selection of the airport-year partitions that a job run processes."""

from collections.abc import Iterable
from hashlib import sha256
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum directory name length on most file systems.
MAX_NAME_LENGTH = 255


class Scope:
    """A filter on airports and years, such as `Scope(["jfk"], [2023])`. An empty selection matches all values."""

    def __init__(self, airports: Iterable[str] = (), years: Iterable[int] = ()):
        self.airports = sorted({airport.strip().upper() for airport in airports})
        self.years = sorted({int(year) for year in years})
        if isinstance(airports, str) or not all(
            airport.isalnum() for airport in self.airports
        ):
            raise ValueError(
                f"Expected a list of airport codes made of letters and digits, got {airports!r}"
            )

    @property
    def name(self) -> str:
        """The directory name for this scope's audits and reports, such as `all` or `JFK_2023`."""
        parts = ["-".join(self.airports), "-".join(map(str, self.years))]
        name = "_".join(part for part in parts if part) or "all"
        return (
            name
            if len(name) <= MAX_NAME_LENGTH
            else f"{name[:40]}~{sha256(name.encode()).hexdigest()[:16]}"
        )

    @property
    def condition(self) -> Column:
        """A filter on `ds_airport` and `ds_year` that supports predicate pushdown and partition pruning."""
        condition = F.lit(True)
        if self.airports:
            condition &= F.col("ds_airport").isin(self.airports)
        if self.years:
            condition &= F.col("ds_year").isin(self.years)
        return condition

    def covers(self, airport: str, year: int) -> bool:
        return (not self.airports or airport in self.airports) and (
            not self.years or year in self.years
        )

    def require_among(self, datasets: Iterable[tuple[str, int]]) -> None:
        """Raise if a selected airport or year is missing from the stored datasets, or if no selected pair exists."""
        datasets = list(datasets)
        for index, (dimension, selected) in enumerate(
            [("airport", self.airports), ("year", self.years)]
        ):
            known = sorted({dataset[index] for dataset in datasets})
            if unknown := [value for value in selected if value not in known]:
                raise ValueError(
                    f"Unknown {dimension} {unknown[0]}; the stored ones are {known}"
                )
        if (
            self.airports
            and self.years
            and not set(product(self.airports, self.years)).intersection(datasets)
        ):
            raise FileNotFoundError(f"No dataset {self.name} is stored")

    def folders(self, layout: str = "ds_airport={airport}/ds_year={year}") -> str:
        """Return a glob matching this scope's partition directories for the given table layout."""
        filters = {"airport": self.airports, "year": [str(year) for year in self.years]}
        return layout.format_map(
            {
                key: "{" + ",".join(vals) + "}" if vals else "*"
                for key, vals in filters.items()
            }
        )


ALL = Scope()


def build_partition_glob(datasets: Iterable[tuple[str, int]]) -> str:
    """Return a glob matching only the partition directories of the given (airport, year) pairs."""
    return (
        "{"
        + ",".join(f"ds_airport={airport}/ds_year={year}" for airport, year in datasets)
        + "}"
    )
