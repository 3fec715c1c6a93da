"""Report slices. Each row contributes to the 'all' rollup and to the slice for its app, plan or country."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALL = "all"
PLANS = (ALL, "weekly", "annual")

# Markets with separate ad metrics, as a mapping from the country name in ad reports to its ISO code.
Markets = Mapping[str, str]
MARKETS: Markets = {"united states": "US", "united kingdom": "GB"}


def get_geo_codes(markets: Markets) -> tuple[str, ...]:
    """Validate the market codes and return 'all' plus the distinct codes. Several names may share a code."""
    if invalid_codes := [
        code for code in markets.values() if not re.fullmatch("[A-Z]{2}", code)
    ]:
        raise ValueError(
            f"a market's code is two capital letters, not {invalid_codes[0]!r}"
        )
    return ALL, *dict.fromkeys(markets.values())


GEOS = get_geo_codes(MARKETS)


def explode_slices(slice_expr: str) -> Column:
    """Generate one row for 'all' and, if it is not null, one for the SQL expression `slice_expr` cast to string."""
    return F.expr(
        f"explode(if({slice_expr} IS NULL, array('{ALL}'), array('{ALL}', CAST({slice_expr} AS STRING))))"
    )


def create_portfolio_row(spark: SparkSession) -> DataFrame:
    """Create a single-row DataFrame with `scope` set to 'all', for reports that include it even without data."""
    return spark.sql(f"SELECT '{ALL}' AS scope")


def filter_slice(
    report: DataFrame, column: str, value: str | None, allowed_values: Sequence[str]
) -> DataFrame:
    """Filter a report to one slice, or keep all slices if `value` is None. Raise ValueError for an unknown value."""
    if value is None:
        return report
    if value not in allowed_values:
        raise ValueError(
            f"{column} must be one of {', '.join(allowed_values)}, not {value!r}"
        )
    return report.filter(F.col(column) == value)
