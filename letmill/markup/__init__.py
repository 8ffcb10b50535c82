"""Helpers for locating raw text in HTML pages, individually or in batches. All other processing runs in Spark."""

from letmill.markup.locate import select
from letmill.markup.tree import Element, Page

__all__ = ["Element", "Page", "select"]
