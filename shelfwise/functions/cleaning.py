"""Column expressions that clean raw retail text.

Every function takes and returns a ``Column`` built only from Spark's own
expressions, so the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.schemas import MONEY

NBSP = "\u00a0"  # no-break space

# Money: optional sign, digits with an optional '.' fraction, at least one digit.
MONEY_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# Quantity: the money form plus an optional exponent.
QUANTITY_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Integer ids: optional sign and ASCII digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# ISO calendar day text, checked for a real day separately.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Price-change reasons of the pricing warehouse and the price types they mean.
PRICE_TYPE_LABELS = {
    "Красный ценник": "Clearance",
    "Регулярная цена": "Regular",
    "Специальная цена": "Special price",
}

# Cyrillic capital and small Ha, which are typed for the Latin X and x in SKU codes.
LOOKALIKE_FROM = "\u0425\u0445"  # Х х
LOOKALIKE_TO = "Xx"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: Column | str) -> Column:
    """Locale money text to ``decimal(18,2)``; NULL when it is not a number.

    No-break spaces are dropped, a decimal comma becomes a point, leading and
    trailing ASCII spaces are ignored. Inner ASCII spaces, exponents, ``NaN``
    and the like give NULL. Rounds half away from zero to cents.
    """
    text = F.btrim(F.translate(_col(c), "," + NBSP, "."), F.lit(" "))
    return F.when(text.rlike(MONEY_PATTERN), text.try_cast(MONEY))


def parse_quantity(c: Column | str) -> Column:
    """Stock quantity text to double; blank text is 0.0, anything else odd is NULL.

    No-break and ASCII spaces are thousands separators and are dropped; an
    exponent is allowed, a decimal comma is not.
    """
    text = F.translate(_col(c), NBSP + " ", "")
    return (
        F.when(_col(c).isNull(), F.lit(None).cast("double"))
        .when(text == "", F.lit(0.0))
        .when(text.rlike(QUANTITY_PATTERN), text.try_cast("double"))
    )


def zone_brand(c: Column | str) -> Column:
    """The text between the first two ASCII spaces of a price zone, else NULL."""
    zone = _col(c)
    spaces = F.length(zone) - F.length(F.replace(zone, F.lit(" "), F.lit("")))
    return F.when(spaces >= 2, F.split_part(zone, F.lit(" "), F.lit(2)))


def price_type_decode(c: Column | str) -> Column:
    """English price type for the known reasons; other values pass through."""
    reason = _col(c)
    out = None
    for label, price_type in PRICE_TYPE_LABELS.items():
        out = (F.when if out is None else out.when)(reason == label, F.lit(price_type))
    return out.otherwise(reason)


def normalize_sku(c: Column | str) -> Column:
    """SKU code with Cyrillic look-alike letters replaced by Latin X and x."""
    return F.translate(_col(c), LOOKALIKE_FROM, LOOKALIKE_TO)


def model_code(c: Column | str) -> Column:
    """The model part of an SKU code: the text before its first '-'."""
    return F.split_part(_col(c), F.lit("-"), F.lit(1))


def _trim_white(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_int64_text(c: Column | str) -> Column:
    """True when trimmed text is a sign and digits that fit a signed 64-bit integer."""
    text = _trim_white(_col(c))
    return F.coalesce(text.rlike(INT_PATTERN) & text.try_cast("long").isNotNull(), F.lit(False))


def strict_int64(c: Column | str, what: str) -> Column:
    """Id text as a long; text that is not a 64-bit integer fails the job."""
    col = _col(c)
    text = _trim_white(col)
    return (
        F.when(col.isNull(), F.lit(None).cast("long"))
        .when(is_int64_text(col), text.cast("long"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"{what} is not a 64-bit integer: "), col)).cast("long")
        )
    )


def iso_date(c: Column | str) -> Column:
    """The date of exact ``yyyy-MM-dd`` text naming a real day, else NULL."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def truncate_to_long(c: Column | str) -> Column:
    """A decimal truncated toward zero to a whole number; NULL becomes 0."""
    return F.coalesce(_col(c).cast("long"), F.lit(0).cast("long"))
