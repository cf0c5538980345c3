"""Tests for the corpus operators. All texts, URLs and chat turns are synthetic."""
