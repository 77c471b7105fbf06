"""Reusable DataFrame operators: bounded broadcasts, SQL-exact anti joins, latest
versions, copy marking, ranked top-k, exact per-group order statistics and
connected components."""
