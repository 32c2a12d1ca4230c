"""Progress logging through the ``eventpanel`` logger: results at INFO, possible model fit problems at WARNING.

Messages go to stderr unless the application has configured logging. Raise the logger's level to suppress them.
"""

import logging

from pyspark.sql import DataFrame

MAX_REPORT_ROWS = 100

log = logging.getLogger("eventpanel")
log.setLevel(log.level or logging.INFO)
_fallback_handler = logging.StreamHandler()
_fallback_handler.addFilter(
    lambda record: log.handlers == [_fallback_handler]
    and not logging.getLogger().handlers
)
log.addHandler(_fallback_handler)


def log_table(title: str, df: DataFrame) -> None:
    """Log up to ``MAX_REPORT_ROWS`` rows of a summary table, with a note if the output is truncated."""
    if log.isEnabledFor(logging.INFO):
        rows = df.limit(MAX_REPORT_ROWS + 1).toPandas()
        note = (
            f" (cut to its first {MAX_REPORT_ROWS} rows)"
            if len(rows) > MAX_REPORT_ROWS
            else ""
        )
        log.info(
            "%s%s\n%s", title, note, rows.head(MAX_REPORT_ROWS).to_string(index=False)
        )
