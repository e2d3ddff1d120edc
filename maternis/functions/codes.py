"""Column expressions for cleaning public-health codes, numbers, dates and file names.

Everything here returns a ``Column`` so it stays inside whole-stage code
generation; nothing calls Python per row.  The helpers take column names and
build one SQL expression each (a single parse on the JVM instead of dozens of
calls per expression), which keeps plan construction cheap for jobs that use
them on many columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def blank_to_null_sql(name: str) -> str:
    return f"CASE WHEN trim({_q(name)}) != '' THEN trim({_q(name)}) END"


def blank_to_null(name: str) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.expr(blank_to_null_sql(name))


def _stripped(name: str) -> str:
    return f"regexp_replace({blank_to_null_sql(name)}, '^0+', '')"


def municipality_code(name: str) -> Column:
    """Normalise a municipality code to 6 digits.

    Trim; empty gives NULL; drop leading zeros; a 7-character rest (6 digits plus
    check digit) keeps its first 6, anything else its last 6; left-pad with '0'.
    """
    s = _stripped(name)
    return F.expr(f"lpad(CASE WHEN length({s}) = 7 THEN substring({s}, 1, 6) ELSE substring({s}, -6, 6) END, 6, '0')")


def municipality_code_last6(name: str) -> Column:
    """Legacy rule: like ``municipality_code`` but always the last 6 characters."""
    return F.expr(f"lpad(substring({_stripped(name)}, -6, 6), 6, '0')")


def _safe_double_sql(text: str) -> str:
    d = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN NOT (isnan({d}) OR abs({d}) = double('infinity')) THEN {d} END"


def safe_double(name: str) -> Column:
    """Text or number to double; unparsable, NaN and infinities give NULL."""
    return F.expr(_safe_double_sql(_q(name)))


def decimal_comma_double(name: str) -> Column:
    """Trim, decimal comma to point, then ``safe_double``."""
    return F.expr(_safe_double_sql(f"regexp_replace(trim({_q(name)}), ',', '.')"))


def safe_int_truncated(name: str, to: str = "int") -> Column:
    """Parse as a number and truncate toward zero; unparsable gives NULL ('01' → 1, ' 7' → 7)."""
    return F.expr(f"try_cast(try_cast({_safe_double_sql(f'trim({_q(name)})')} AS BIGINT) AS {to})")


def _date_sql(y: str, m: str, d: str) -> str:
    dt = f"try_cast(concat_ws('-', {y}, {m}, {d}) AS DATE)"
    return f"CASE WHEN year({dt}) BETWEEN 1900 AND 2100 THEN {dt} END"


def parse_mixed_date(name: str) -> Column:
    """A date written as ``yyyyMMdd`` or, failing that, ``ddMMyyyy``.

    A string that is not 8 digits, or that is no valid calendar date with a year
    from 1900 to 2100 in either reading, gives NULL.
    """
    s = _q(name)
    first = _date_sql(f"substring({s}, 1, 4)", f"substring({s}, 5, 2)", f"substring({s}, 7, 2)")
    second = _date_sql(f"substring({s}, 5, 4)", f"substring({s}, 3, 2)", f"substring({s}, 1, 2)")
    return F.expr(f"CASE WHEN {s} RLIKE '^[0-9]{{8}}$' THEN coalesce({first}, {second}) END")


# File-name grammar of each landed system; groups capture the attributes in name order.
FILE_PATTERNS = {
    "procedures": "^SIA_PRENATAL_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$",
    "notifications": "^SINAN_([A-Z]{4})_([0-9]{4})[.]parquet$",
    "maternal_deaths": "^SIM_MATERNO_([A-Za-z]{2})_([0-9]{4})[.]parquet$",
    "facilities": "^CNES_([A-Z]{2})_([A-Za-z]{2})_([0-9]{4})_([0-9]{2})[.]parquet$",
    "nutrition_visits": "^sisvan_gestante_([0-9]{4})[.]parquet$",
    "nutrition_csv": "^sisvan_estado_nutricional_([0-9]{4})[.]csv$",
}


def file_parses(system: str, name: str = "source_file") -> Column:
    return F.expr(f"coalesce({_q(name)} RLIKE '{FILE_PATTERNS[system]}', false)")


def file_part(system: str, group: int, name: str = "source_file") -> Column:
    """Capture ``group`` of the system's file-name pattern (NULL when the name does not parse)."""
    p = FILE_PATTERNS[system]
    return F.expr(f"CASE WHEN {_q(name)} RLIKE '{p}' THEN regexp_extract({_q(name)}, '{p}', {group}) END")


def significance_stars(name: str) -> Column:
    """'***' below 0.001, '**' below 0.01, '*' below 0.05, else 'ns'."""
    p = _q(name)
    return F.expr(f"CASE WHEN {p} < 0.001 THEN '***' WHEN {p} < 0.01 THEN '**' WHEN {p} < 0.05 THEN '*' "
                  f"WHEN {p} IS NOT NULL THEN 'ns' END")


def whole_json(column: str) -> Column:
    """The text if it is one JSON value and nothing else, otherwise NULL.

    Spark's parsers stop at the end of the first value; text after it breaks the value
    that is put around it here.
    """
    text = F.col(column)
    around = [F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"b":'), text, F.lit("}"))]
    sound = F.try_parse_json(text).isNotNull()
    for outer in around:
        sound = sound & F.try_parse_json(outer).isNotNull()
    return F.when(sound, text)
