"""SQL text fragments for checking results in DuckDB.

DuckDB divides decimals in floating point, which cannot reproduce half-up
rounding exactly.  :func:`div_half_up` writes the division as integer
arithmetic on scaled values so the check is exact.
"""

from __future__ import annotations


def div_half_up(num: str, den: str, scale: int, num_scale: int, den_scale: int, dtype: str,
                try_cast: bool = False) -> str:
    """SQL for ROUND_HALF_UP(num / den, scale) cast to ``dtype``; NULL when den is 0."""
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    shift = scale + den_scale - num_scale
    if shift >= 0:
        n = f"({n} * CAST({10 ** shift} AS HUGEINT))"
    else:
        d = f"({d} * CAST({10 ** -shift} AS HUGEINT))"
    r = f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    unit = f"CAST('{1 / 10 ** scale:.{scale}f}' AS DECIMAL(18,{scale}))" if scale else "1"
    cast = "TRY_CAST" if try_cast else "CAST"
    return f"CASE WHEN ({den}) <> 0 THEN {cast}(CAST({r} AS DECIMAL(38,0)) * {unit} AS {dtype}) END"
