"""Render headings, tables and metric lists as lines of text."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime

COUNT_FORMAT = "{:,}"
CURRENCY_FORMAT = "${:,.2f}"
RATING_FORMAT = "{:.2f}"
PERCENT_FORMAT = "{}%"
TEXT_FORMAT = "{}"


def show(value: object, fmt: str) -> str:
    """Format a value with the given format string, or return 'n/a' for None."""
    return "n/a" if value is None else fmt.format(value)


def sort_by_rank(rows: Iterable[Mapping]) -> list[Mapping]:
    """Sort rows by their rank column, `place`."""
    return sorted(rows, key=lambda row: row["place"])


def render_document(
    title: str, written_at: datetime, sections: Mapping[str, Iterable[str]]
) -> Iterator[str]:
    """Yield the lines of a report with a title, timestamp and numbered sections."""
    yield from (title, "=" * len(title), f"Written {written_at:%Y-%m-%d %H:%M:%S %Z}")
    for number, (name, content) in enumerate(sections.items(), start=1):
        heading = f"{number}. {name}"
        yield from ("", heading, "-" * len(heading))
        yield from content


def table(rows: Iterable[Mapping], columns: Mapping[str, tuple[str, str]]) -> list[str]:
    """Render rows as a text table; `columns` maps each header to its field and format string."""
    body = [[show(row[field], fmt) for field, fmt in columns.values()] for row in rows]
    left_aligned = [fmt == TEXT_FORMAT for _, fmt in columns.values()]
    return _align_cells([list(columns), *body], left_aligned) if body else ["(none)"]


def figures(values: Mapping[str, str]) -> list[str]:
    """Render labelled values, one per line."""
    return _align_cells(
        [[f"{label}:", value] for label, value in values.items()], [True, True]
    )


def _align_cells(
    cells: Sequence[Sequence[str]], left_aligned: Sequence[bool]
) -> list[str]:
    widths = [max(map(len, column)) for column in zip(*cells)]
    return [
        "  ".join(
            cell.ljust(width) if align_left else cell.rjust(width)
            for cell, width, align_left in zip(row, widths, left_aligned)
        ).rstrip()
        for row in cells
    ]
