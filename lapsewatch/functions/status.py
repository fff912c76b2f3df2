"""Parse "state - detail" status strings and derive the churn label from the state."""

from pyspark.sql import Column
from pyspark.sql.functions import get, split, substring_index, trim, when

ACTIVE = "Activo"
INACTIVE = "Inactivo"


def get_hyphen_part(text: Column | str, index: int) -> Column:
    """Split on hyphens and return the part at the 0-based `index`; null if out of range."""
    return get(split(text, "-"), index)


def state(status: Column | str) -> Column:
    """Return the trimmed text before the first hyphen."""
    return trim(substring_index(status, "-", 1))


def detail(status: Column | str) -> Column:
    """Return the second hyphen-separated part, trimmed; null if there is no hyphen."""
    return trim(get_hyphen_part(status, 1))


def churn_label(program_state: Column | str) -> Column:
    """Return 1 for a cancelled program, 0 for an active one and null for any other state."""
    trimmed = trim(program_state)
    return when(trimmed == INACTIVE, 1).when(trimmed == ACTIVE, 0)
