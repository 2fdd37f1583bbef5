"""Infer a new source's settings from its data: date and time formats, code domains, transfer labels."""
