"""Column expressions used by the operators; all run inside the JVM."""

from pollstar.functions.parsing import (
    calendar_date,
    decimal_text,
    integer_text,
    with_result_members,
)

__all__ = ["calendar_date", "decimal_text", "integer_text", "with_result_members"]
