"""Incremental tables that apply new, late-arriving and amended rows without a full rebuild."""
