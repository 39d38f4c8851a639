"""Parse numbers and normalise request routes in string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, rtrim, translate, when

from riskloom.functions.numeric import finite_or_null

_SPACE = r"\p{IsWhite_Space}*+"
_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"
_JSON_NUMBER = rf"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?{_EXPONENT}\z"
_USER_INPUT_NUMBER = (
    rf"\A{_SPACE}([+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++){_EXPONENT}){_SPACE}\z"
)

LOOKUP_ROUTE = "/lookup/{sk_id}"


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only whitespace, including non-breaking spaces."""
    return text.isNull() | text.rlike(rf"\A{_SPACE}\z")


def parse_json_number(text: Column) -> Column:
    """Parse text that is exactly one finite JSON number; otherwise return null."""
    return when(text.rlike(_JSON_NUMBER), finite_or_null(text.try_cast("double")))


def parse_typed_number(text: Column) -> Column:
    """Parse user input to a finite number or null, allowing padding and a decimal comma."""
    number_text = regexp_extract(translate(text, ",", "."), _USER_INPUT_NUMBER, 1)
    return finite_or_null(number_text.try_cast("double"))


def normalize_route(path: Column) -> Column:
    """Strip trailing slashes and map all applicant lookups to one route template."""
    route = rtrim(path, lit("/"))
    return (
        when(route == "", "/")
        .when(route.startswith("/lookup/"), LOOKUP_ROUTE)
        .otherwise(route)
    )
