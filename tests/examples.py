"""Synthetic trips and files for hand-written tests. Each ride number produces a distinct key."""

from datetime import datetime
from pathlib import Path

from tripyard.schemas import RECORD_FIELDS

HEADER = ",".join(RECORD_FIELDS)
MONDAY = "2018-05-07 08:00:00"


def record(
    ride: int, source="vans", region="Aster", time: str | None = MONDAY
) -> tuple:
    """Build a raw record with the five input fields."""
    return region, f"POINT ({ride} 45)", "POINT (8 46)", time, source


def trip(ride: int, source="vans", region="Aster", time: str | None = MONDAY) -> tuple:
    """Build the cleaned trip corresponding to ``record``, without an id."""
    return (
        region,
        time and datetime.fromisoformat(time),
        source,
        str(ride),
        "45",
        "8",
        "46",
    )


def write_input_csv(
    root: Path, name: str, *lines: tuple | str, header: str = HEADER
) -> None:
    """Write records or raw text lines to a CSV file in ``<root>/consume``."""
    csv_lines = [
        line if isinstance(line, str) else ",".join(value or "" for value in line)
        for line in lines
    ]
    path = root / "consume" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in [header, *csv_lines]).encode())


def list_file_names(folder: Path, pattern: str = "*.csv") -> list[str]:
    """Search ``folder`` recursively and return the sorted names of matching files."""
    return sorted(path.name for path in folder.rglob(pattern))
