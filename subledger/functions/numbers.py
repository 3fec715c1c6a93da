"""Money and ratio expressions. Amounts remain exact decimals until the final report output."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_agg_columns(agg_exprs: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of output name to SQL aggregate expression."""
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in agg_exprs.items()]


def total(amount: str, where: str = "true") -> Column:
    """Return the exact sum of `amount` over rows matching the SQL predicate `where`, or 0 if none match."""
    return F.expr(f"coalesce(sum({amount}) FILTER (WHERE {where}), 0)")


def count_where(condition: str) -> Column:
    """Count the rows matching a SQL predicate."""
    return F.expr(f"count_if({condition})")


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to cents, half away from zero."""
    return F.round(amount, 2)


def ratio(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator` as an unrounded double, or null if `denominator` is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def percent(numerator: str, denominator: str) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or null if `denominator` is 0."""
    return ratio(f"100 * ({numerator})", denominator)


def rounded_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Return `numerator / denominator` rounded half away from zero, or 0 if `denominator` is not positive.

    Integer division determines the last digit, which avoids double rounding for quotients near a tie.
    """
    scale = 10**places
    scaled_quotient = (
        f"(2 * {scale} * abs({numerator}) + ({denominator})) DIV (2 * ({denominator}))"
    )
    return F.expr(
        f"if(({denominator}) > 0, if(({numerator}) < 0, -1, 1) * ({scaled_quotient}) / {scale}, 0)"
    )


def quantiles(column: str, **probabilities: float) -> list[Column]:
    """Compute named approximate quantiles from one mergeable sketch. Each is an observed value in the group."""
    percentiles = F.percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [percentiles[index].alias(name) for index, name in enumerate(probabilities)]


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast every decimal column to double, for consumers such as charts."""
    return report.selectExpr(
        *(
            (
                f"CAST(`{field.name}` AS DOUBLE) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in report.schema
        )
    )
