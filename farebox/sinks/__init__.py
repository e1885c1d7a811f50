"""Where loaded trips go: Parquet folders, catalog tables and text side outputs."""

__all__ = [
]
