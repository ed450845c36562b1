"""Helpers for writing small directory trees of raw trajectory and label files."""

from pathlib import Path


def line(
    lat: object, lon: object, time: str, altitude: object = 100, day: str = "2024-01-01"
) -> str:
    return f"{lat},{lon},0,{altitude},45292.3,{day},{time}"


def write_track(
    root: Path, user: str, filename: str, lines: list[str], ending: str = "\n"
) -> None:
    header = ["header"] * 4 + [line(1, 1, "00:00:00"), "header"]
    _write(root / user / "Trajectory" / filename, header + lines, ending)


def write_diary(root: Path, user: str, *labels: tuple[str, str, str]) -> None:
    lines = [
        f"2024/01/01 {start}\t2024/01/01 {end}\t{mode}" for start, end, mode in labels
    ]
    _write(root / user / "labels.txt", ["header", *lines], "\n")


def short_walk(hour: int = 8) -> list[str]:
    return [line(10, 20 + step / 10_000, f"{hour:02d}:00:{step}0") for step in range(3)]


def _write(path: Path, lines: list[str], ending: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(text + ending for text in lines).encode())
