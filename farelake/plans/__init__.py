"""Analytical reports, each built as a lazy DataFrame plan over trips and the zone lookup table."""
