"""Centerline borough codes and the ticket county codes they stand for."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Centerline borough code -> ticket violation county code.
BOROUGH_COUNTIES = {"1": "NY", "2": "BX", "3": "K", "4": "QN", "5": "ST"}


def decode_borough(borocode: Column, strict: bool = True) -> Column:
    """County code of a borough code.

    Only the exact texts '1' to '5' are codes.  With ``strict`` any other value,
    blank, null or padded included, fails the job with an error naming it;
    otherwise such values decode to null so the caller can drop them.
    """
    expr = None
    for code, county in BOROUGH_COUNTIES.items():
        test = borocode == F.lit(code)
        expr = F.when(test, F.lit(county)) if expr is None else expr.when(test, F.lit(county))
    if not strict:
        return expr
    shown = F.coalesce(F.concat(F.lit("'"), borocode, F.lit("'")), F.lit("null"))
    message = F.concat(
        F.lit("unknown centerline borough code "),
        shown,
        F.lit("; expected one of '1', '2', '3', '4', '5'"),
    )
    return expr.otherwise(F.raise_error(message))
