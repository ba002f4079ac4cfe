"""Connected components, shared with the rest of the library."""

from lakeloom.operators.components import connected

__all__ = ["connected"]
