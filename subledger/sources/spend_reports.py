"""Parser for ad spend report pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DecimalType, DoubleType

from subledger.functions.payloads import json_field, json_subdocument, with_parsed_json
from subledger.functions.text import first_non_empty, quoted
from subledger.sources.schemas import STRING, build_struct

_COST_TYPE = DecimalType(22, 2)
SPEND_ROW_SCHEMA = build_struct(
    app=STRING, day=STRING, date=STRING, country=STRING, network_cost=_COST_TYPE
)
SPEND_PAGE_SCHEMA = build_struct(rows=ArrayType(SPEND_ROW_SCHEMA))

_DECIMAL_PATTERN = quoted(r"\A[+-]?(\d+\.?\d*|\.\d+)\z")
_DATE_PREFIX_PATTERN = quoted(r"\A(?!0000)\d{4}-\d\d-\d\d")


def parse_spend_reports(pages: DataFrame) -> DataFrame:
    """Explode each page's `rows` array into typed rows; error pages and malformed pages produce none.

    `spend_date` is null unless the element has a valid date. `spend_usd` is the cost, sent as a number or decimal
    string, rounded to cents; any other value becomes 0. A cost with more than 20 integer digits overflows to null.
    """
    field_sql = partial(json_field, "element", SPEND_ROW_SCHEMA)
    cost_from_text_sql = f"if(cost_text RLIKE {_DECIMAL_PATTERN}, try_cast(cost_text AS {_COST_TYPE.simpleString()}), 0)"
    return (
        with_parsed_json(pages, "body", SPEND_PAGE_SCHEMA)
        .selectExpr(
            "report_id",
            "pulled_at",
            f"posexplode({json_subdocument('doc', 'rows')}) AS (position, element)",
        )
        .selectExpr(
            "* EXCEPT (element)",
            *(f"{field_sql(name)} AS {name}" for name in SPEND_ROW_SCHEMA.names),
            f"{field_sql('network_cost', STRING)} AS cost_text",
            f"{field_sql('network_cost', DoubleType())} IS NOT NULL AS cost_is_number",
            f"{first_non_empty('day', 'date')} AS day_text",
        )
        .selectExpr(
            "report_id",
            "position",
            "pulled_at",
            "coalesce(app, '') AS app_label",
            "coalesce(country, '') AS country",
            f"if(day_text RLIKE {_DATE_PREFIX_PATTERN}, try_cast(left(day_text, 10) AS DATE), NULL) AS spend_date",
            f"if(cost_is_number, network_cost, {cost_from_text_sql}) AS spend_usd",
        )
    )
