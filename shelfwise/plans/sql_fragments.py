"""DuckDB SQL fragments stating the cleaning rules in plain SQL.

They build the reference SQL texts that tests run on DuckDB and compare with
the Spark jobs. Each takes the SQL text of a column and returns an expression.
"""

from __future__ import annotations

NBSP_SQL = "chr(160)"


def money(x: str) -> str:
    text = f"trim(replace(replace({x}, {NBSP_SQL}, ''), ',', '.'), ' ')"
    return (
        f"(CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN TRY_CAST({text} AS DECIMAL(18,2)) END)"
    )


def quantity(x: str) -> str:
    text = f"replace(replace({x}, {NBSP_SQL}, ''), ' ', '')"
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN {text} = '' THEN 0.0::DOUBLE "
        f"WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({text} AS DOUBLE) END)"
    )


def zone_brand(x: str) -> str:
    return (
        f"(CASE WHEN length({x}) - length(replace({x}, ' ', '')) >= 2 "
        f"THEN split_part({x}, ' ', 2) END)"
    )


def price_type(x: str) -> str:
    return (
        f"(CASE {x} WHEN 'Красный ценник' THEN 'Clearance' "
        f"WHEN 'Регулярная цена' THEN 'Regular' "
        f"WHEN 'Специальная цена' THEN 'Special price' ELSE {x} END)"
    )


def normalize(x: str) -> str:
    return f"translate({x}, 'Хх', 'Xx')"


def iso_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({x} AS DATE) END)"
    )
