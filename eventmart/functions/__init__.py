"""Column expressions shared by the operators; all run inside the JVM."""
from eventmart.functions.time import (
    calendar_date,
    date_key,
    is_unparsable_time,
    parse_event_time,
)

__all__ = [
    "calendar_date",
    "date_key",
    "is_unparsable_time",
    "parse_event_time",
]
