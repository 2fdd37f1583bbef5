"""Approximate aggregations using fixed-size sketches, where exact results need a full shuffle."""
