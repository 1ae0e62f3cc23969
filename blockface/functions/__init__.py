"""Column expressions used by the blockface operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation with no Python UDF.
"""

from blockface.functions.addresses import (
    bound_forms,
    house_forms,
)
from blockface.functions.boroughs import BOROUGH_COUNTIES, decode_borough
from blockface.functions.dates import year_token
from blockface.functions.numbers import INTEGER_PATTERN, integer_value, is_integer
from blockface.functions.text import blank_if_null, street_key

__all__ = [
    "BOROUGH_COUNTIES",
    "INTEGER_PATTERN",
    "blank_if_null",
    "bound_forms",
    "decode_borough",
    "house_forms",
    "integer_value",
    "is_integer",
    "street_key",
    "year_token",
]
