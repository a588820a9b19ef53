"""Log job progress to the ``launchcast`` logger."""

import logging

from pyspark.sql import DataFrame

MAX_LOGGED_ROWS = 200

log = logging.getLogger(__name__)


def log_table(title: str, summary: DataFrame, level: int = logging.INFO) -> None:
    """Log a small aggregate as a text table, unless it has no rows."""
    if not log.isEnabledFor(level):
        return
    rows = summary.take(MAX_LOGGED_ROWS + 1)
    if len(rows) > MAX_LOGGED_ROWS:
        rows, title = rows[:-1], f"{title} (only the first {MAX_LOGGED_ROWS} rows)"
    if rows:
        lines = [
            summary.columns,
            *[[_format_cell(value) for value in row] for row in rows],
        ]
        widths = [max(map(len, column)) for column in zip(*lines, strict=True)]
        table = "\n".join(
            "  ".join(map(str.ljust, line, widths)).rstrip() for line in lines
        )
        log.log(level, "%s\n%s", title, table)


def _format_cell(value: object) -> str:
    return f"{value:.4f}" if isinstance(value, float) else str(value)
