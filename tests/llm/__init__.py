"""Tests for the corpus operators. All texts, pages and vectors defined here are synthetic."""
