"""White space, numerals and identifiers derived from text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space, Unicode separators such as the no-break space, and the byte order mark.
_WHITE_SPACE = r"[\s\p{Z}\uFEFF]"
_NUMERAL = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def trim_white_space(text: Column) -> Column:
    """Trim every kind of white space, where ``trim`` only knows the plain space."""
    return F.regexp_replace(
        text, rf"\A{_WHITE_SPACE}++|(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z", ""
    )


def is_blank(text: Column) -> Column:
    """Whether a text is empty or all white space."""
    return text.rlike(rf"\A{_WHITE_SPACE}*+\z")


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def parse_numeral(text: Column) -> Column:
    """A decimal numeral as a double, else null. A plain cast would also take ``NaN``, ``1d`` or padding."""
    return F.when(text.rlike(_NUMERAL), text.try_cast("double"))


def name_based_uuid(namespace: str, *parts: Column | str) -> Column:
    """A version 3 UUID for a natural key. Unlike a random one, it survives retried tasks and replays."""
    name = F.to_json(
        F.array(F.lit(namespace), *(F.concat_ws("", part) for part in parts))
    )
    return F.regexp_replace(
        F.md5(name), r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
