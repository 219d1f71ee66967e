"""Reusable operators for any table: lists, ranking, measures, pairs, graphs."""
