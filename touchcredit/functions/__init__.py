"""Column expressions shared by the operators; all run inside the JVM."""
from touchcredit.functions.timestamps import is_valid_date, parse_moment

__all__ = [ "is_valid_date", "parse_moment"]
