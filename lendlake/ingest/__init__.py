"""Load saved source responses and legacy databases into raw tables, with unscaled values and provenance columns."""
