"""Column expressions shared by the operators: tokenizing, strict number parsing, number text."""

from sensorflow.functions.parse import strict_decimal, strict_integer, trimmed
from sensorflow.functions.text import number_text, split_dropping_trailing

__all__ = ["number_text", "split_dropping_trailing", "strict_decimal", "strict_integer", "trimmed"]
