"""Column expressions: exact integer arithmetic and text templates."""
from tableprep.functions.text import format_template

__all__ = [ "format_template"]
