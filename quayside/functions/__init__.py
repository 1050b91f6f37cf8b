"""Shared column expressions for business metrics, banding and rounding."""
