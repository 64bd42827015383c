"""Column expressions: tolerant parsers and physical formulas."""

from cellpulse.functions.parsing import parse_day_first_ts, parse_number_text, parse_whole_number
from cellpulse.functions.physics import (
    calc_power_w, dcir_parts, energy_proxy_mwh, is_discharge, state_of,
)

__all__ = [
    "parse_day_first_ts", "parse_number_text", "parse_whole_number",
    "calc_power_w", "dcir_parts", "energy_proxy_mwh", "is_discharge", "state_of",
]
