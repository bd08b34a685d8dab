"""Reusable operators: checked broadcasts, graph traversal, as-of joins, sampling."""
