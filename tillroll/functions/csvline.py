"""Splitting one delivered CSV line into its fields, as JVM-side regular expressions.

A line splits at commas outside double quotes. A double quote opens a quoted stretch that runs to
the next single quote character (``""`` inside it is a literal quote) or, if never closed, to the
end of the line. The quotes around a stretch are removed and ``""`` inside becomes ``"``. Nothing
is trimmed, and an empty field is null. Fields bind by position; missing ones are null and extra
ones are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import RAW_COLUMNS

# A quoted stretch: opening quote, then plain characters or doubled quotes, then a closing quote
# or the end of the line. Possessive quantifiers keep long descriptions linear-time.
QUOTED_STRETCH = r'"(?:[^"]++|"")*+(?:"|\z)'
QUOTED_STRETCH_CAPTURE = r'"((?:[^"]++|"")*+)(?:"|\z)'
# One field: plain characters and quoted stretches, then a comma or the end of the line.
# \G makes each match start where the previous one ended.
FIELD = r'\G((?:[^,"]++|' + QUOTED_STRETCH + r')*+)(?:,|\z)'

WHOLE_INT = r"^[+-]?\d+\z"
DECIMAL_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c="line") -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def raw_fields(line: Column) -> Column:
    """Array of the field texts of a line, unquoted; empty ones are null. May carry one extra null at the end.

    All fields go through one expression. With one for each column, the generated method grows so long
    that the JVM leaves it uncompiled.
    """
    quoted = F.regexp_extract_all(line, F.lit(FIELD), 1)
    return F.transform(F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted), unquote)


def field_count(line: Column) -> Column:
    """Number of fields: unquoted commas plus one."""
    return F.size(F.split(F.regexp_replace(line, QUOTED_STRETCH, ""), ",", -1))


def unquote(field: Column) -> Column:
    """Field text with quoted stretches opened up; empty text becomes null.

    Only fields that hold a quote character go through the regular expression.
    """
    opened = F.regexp_replace(field, QUOTED_STRETCH_CAPTURE, "$1")
    # Every quote left after opening came from a doubled quote inside a stretch.
    opened = F.replace(opened, F.lit('""'), F.lit('"'))
    plain = F.instr(field, '"') == 0
    return F.nullif(F.when(plain, field).otherwise(opened), F.lit(""))


def whole_int(text: Column) -> Column:
    """Int value of text that is a whole number in range, else null."""
    return F.when(text.rlike(WHOLE_INT), text.try_cast("int"))


def decimal_number(text: Column) -> Column:
    """Double value of text that is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def field_texts(fields: Column) -> list[Column]:
    """The eight field texts of :func:`raw_fields`, by position; missing fields are null."""
    return [F.get(fields, i) for i in range(len(RAW_COLUMNS))]


def typed_raw_columns(fields: Column) -> list[Column]:
    """The eight raw columns with the declared types, named as in the raw schema."""
    texts = field_texts(fields)
    out = []
    for name, text in zip(RAW_COLUMNS, texts):
        if name == "Quantity":
            out.append(whole_int(text).alias(name))
        elif name == "UnitPrice":
            out.append(decimal_number(text).alias(name))
        else:
            out.append(text.alias(name))
    return out
