"""Column expressions shared by the readers and operators."""

from follownet.functions.ids import parse_id, strict_long, trim_ascii
from follownet.functions.actions import clean_action

__all__ = ["parse_id", "strict_long", "trim_ascii", "clean_action"]
