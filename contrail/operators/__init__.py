"""Reusable DataFrame operators: keyed aggregates, top-k, best legs, upserts, graph and sketches."""
