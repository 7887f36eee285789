"""Tests for the corpus operators. All texts, pages and benchmark items here are synthetic."""
