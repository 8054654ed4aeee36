"""Pieces shared by the reference SQL (DuckDB dialect) that states what some
reports return.  The reports themselves never run this SQL; tests run it in
DuckDB over the same tables and compare."""

# Integer value of a quantity text: optional sign and ASCII digits, ASCII
# white space around, fitting a 32-bit integer; NULL otherwise.
_WS = r"[ \t\n\r\f\v]*"


def int_of(col: str) -> str:
    return f"TRY_CAST(regexp_extract({col}, '^{_WS}([+-]?[0-9]+){_WS}$', 1) AS INTEGER)"


def time_of(col: str) -> str:
    return f"TRY_CAST({col} AS TIMESTAMP)"


# Finite decimal value of a speed text, NULL otherwise; -0 reads as 0.
def finite_of(col: str) -> str:
    pat = rf"^{_WS}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WS}$"
    v = f"TRY_CAST(regexp_extract({col}, '{pat}', 1) AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({col}, '{pat}') AND NOT isinf({v}) THEN {v} + 0.0 END)"
