"""Number grammars used on text fields.

Every event field is stored as the text the player typed, so reports decide
per use what counts as a number:

* an *integer quantity* is an optional sign and ASCII digits, with ASCII white
  space around it, that fits a 32-bit signed integer (``' 2'``, ``'07'``,
  ``'+4'``; not ``'2.5'``, ``'1e3'``, ``'NaN'`` or ``'99999999999'``);
* a *decimal* is an optional sign, digits with an optional point, and an
  optional exponent;
* a *validation number* is a decimal or ``inf``, ``infinity`` or ``nan`` in any
  case, with white space of any script around it, which is what the API's
  float parse accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, carriage return, form feed, vertical tab.
_WS = r"[ \t\n\r\f\x0B]*"
INTEGER_PATTERN = rf"^{_WS}([+-]?[0-9]+){_WS}\z"
DECIMAL_PATTERN = rf"^{_WS}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WS}\z"
# All white space of Unicode, and the four information separators.
_ANY_WS = r"[\t-\r\x1c-\x20\x85\p{Z}]*"
VALIDATION_PATTERN = (
    rf"^{_ANY_WS}([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    rf"|[iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])){_ANY_WS}\z"
)


def integer_quantity(text: Column) -> Column:
    """The 32-bit integer value of ``text``, or NULL when it is not an integer."""
    digits = F.regexp_extract(text, INTEGER_PATTERN, 1)
    return F.when(text.rlike(INTEGER_PATTERN), digits.try_cast("int"))


def units(text: Column) -> Column:
    """Integer quantity with non-integers counting as 0, for sums."""
    return F.coalesce(integer_quantity(text), F.lit(0))


def finite_decimal(text: Column) -> Column:
    """The value of a decimal text when it is finite, else NULL; -0 reads as 0."""
    value = F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double")
    finite = F.when(
        text.rlike(DECIMAL_PATTERN) & value.isNotNull()
        & (F.abs(value) != F.lit(float("inf"))),
        value,
    )
    return finite + F.lit(0.0)


def is_validation_number(text: Column) -> Column:
    """True when the API would parse ``text`` as a float (NULL text is not)."""
    return F.coalesce(text.rlike(VALIDATION_PATTERN), F.lit(False))


def validation_value(text: Column) -> Column:
    """The value of a validation number, infinite ones and nan included, else NULL."""
    body = F.lower(F.regexp_extract(text, VALIDATION_PATTERN, 1))
    return (
        F.when(body.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .when(body.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
        .when(body.rlike(r"^\+?inf(inity)?$"), F.lit(float("inf")))
        .otherwise(body.try_cast("double"))
    )


def is_negative_number(text: Column) -> Column:
    """True for a validation number below zero; nan and -0 are not below zero."""
    return is_validation_number(text) & F.coalesce(validation_value(text) < F.lit(0.0), F.lit(False))
