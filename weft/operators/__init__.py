"""Reusable DataFrame operators: rankings, keyed upserts, grouping into
random chunks, breadth-first search, connected components and nested-field
updates."""
