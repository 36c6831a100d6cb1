"""Column expressions used across the pipeline; all are built-in Spark functions (JVM, codegen)."""

from touchline.functions.numeric import per90, round_half_up, safe_ratio, to_float, to_int
from touchline.functions.text import clean_display, clean_key, clean_key_value, extract_number

__all__ = [
    "clean_display",
    "clean_key",
    "clean_key_value",
    "extract_number",
    "per90",
    "round_half_up",
    "safe_ratio",
    "to_float",
    "to_int",
]
