"""Readers that turn raw tables and files into typed DataFrames.

Parsers return a :class:`Parsed` result so that callers can keep the accepted
rows and quarantine the rejected ones without parsing twice in code;
``checks`` holds one boolean ``accepted`` per input row, for counting both
sides in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Parsed:
    accepted: DataFrame
    rejected: DataFrame
    checks: DataFrame
