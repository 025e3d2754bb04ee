"""Reference SQL (DuckDB dialect) for the message jobs, over ``fragments``."""

from __future__ import annotations

# Distinct rows, non-null pieces joined in ascending sequence order.
CONCAT_BY_KEY = """
WITH d AS (SELECT DISTINCT msg_key, seq, piece FROM fragments)
SELECT msg_key, COALESCE(string_agg(piece, '' ORDER BY seq), '') AS message,
       COUNT(piece) AS pieces
FROM d GROUP BY msg_key"""
