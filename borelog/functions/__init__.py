"""Column expressions: everything here returns a ``Column`` built from Spark's
own JVM functions (no Python runs per row), and nothing here triggers a job."""

from borelog.functions.readings import (
    valid_reading, porosity, water_saturation, is_singular, masked, masked_columns, utc_date,
)
from borelog.functions.text import two_decimals, shortest_double_text

__all__ = [
    "valid_reading", "porosity", "water_saturation", "is_singular", "masked",
    "masked_columns", "utc_date",
    
     "two_decimals", "shortest_double_text",
]
