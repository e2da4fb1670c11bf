"""Inputs that need care: long quoted fields, empty texts in CSV files, tables stored as folders, and empty reports."""

from __future__ import annotations

import os
from retailscope.sources.tables import new_version
from tests.builders import labels


def test_versions_sort_in_the_order_they_were_made():
    names = [new_version() for _ in range(200)]
    assert [n.split("-")[0] for n in names] == sorted(n.split("-")[0] for n in names)
