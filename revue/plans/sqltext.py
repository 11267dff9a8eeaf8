"""Helpers for the DuckDB reference SQL kept beside each job.

The reference SQL states, in another engine, what a job returns; tests run it
over the same tables and compare the results with the Spark job's.
"""

from __future__ import annotations


def round_half_up(num: str, den: str) -> str:
    """SQL for ``num / den`` rounded half away from zero to 2 decimals; null when ``den`` is 0.

    ``num * 200 + den`` is integral for the integer and half-step sums it is
    used on, so the quotient's floor is exact.
    """
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * floor((abs({num}) * 200 + ({den})) "
            f"/ (2.0 * ({den}))) / 100 END)")


def with_ctes(body: str, **ctes: str) -> str:
    """``WITH name AS (sql), ... body``, in the order given."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"
