"""Operators that are more than one expression: size-checked joins, merges, counter stores, sinks."""
