"""Rankings from large ratings tables, adjusted for rater bias."""

from panelscore.config import Centering, Method, Tiers
from panelscore.errors import GateFailure, InputError
from panelscore.panel import Panel
from panelscore.sources.inputs import Inputs, ReadOptions, read_inputs

__all__ = [
    "Centering",
    "GateFailure",
    "InputError",
    "Inputs",
    "Method",
    "Panel",
    "ReadOptions",
    "Tiers",
    "read_inputs",
]
