"""Readers for the school's tables, its branch directory and text exports of its lesson log."""
