"""Validation with quarantine: rejected rows are kept aside with a reason, never dropped
silently, and valid rows continue typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.dates import invoice_time
from rivulet.functions.records import is_json_object

PRICE_TYPE = "decimal(38,18)"

# Accepted text shapes for invoice numbers; \z so that a trailing newline does not pass.
WHOLE_NUMBER = r"^-?[0-9]+\z"
DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose failure condition holds, else null."""
    reason = None
    for name, failed in checks:
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, name)
    return reason


def invoice_checks() -> list[tuple[str, Column]]:
    quantity = F.col("Quantity")
    price = F.col("UnitPrice")
    return [
        # numbers with more digits than their type holds can't be typed either
        ("quantity", quantity.try_cast("long").isNull() | ~quantity.rlike(WHOLE_NUMBER)),
        ("price", price.try_cast(PRICE_TYPE).isNull() | ~price.rlike(DECIMAL)),
        ("date", invoice_time("InvoiceDate").isNull()),
    ]


def check_invoices(lines: DataFrame) -> DataFrame:
    """Tag each line with ``reason``: the first of quantity, price, date it fails, else null."""
    return lines.withColumn("reason", first_failure(invoice_checks()))


def rejected(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull())


def typed_invoices(checked: DataFrame) -> DataFrame:
    """Lines that passed, with ``line_quantity`` (whole number), ``line_price`` (decimal) and
    ``invoice_time`` (timestamp) next to their text."""
    return (
        checked.filter(F.col("reason").isNull())
        .drop("reason")
        .withColumn("line_quantity", F.col("Quantity").cast("long"))
        .withColumn("line_price", F.col("UnitPrice").cast(PRICE_TYPE))
        .withColumn("invoice_time", invoice_time("InvoiceDate"))
    )


def check_tip_records(records: DataFrame) -> DataFrame:
    """Tag tip records with the first reason they cannot be used: ``empty`` (null or zero
    bytes), ``malformed`` (not one JSON object) or ``no_user`` (``user_id`` missing, null or
    not JSON text). Valid records get a null reason."""
    text = F.col("value").cast("string")
    user_type = F.expr(
        "schema_of_variant(try_variant_get(try_parse_json(CAST(value AS STRING)), '$.user_id'))"
    )
    return records.withColumn(
        "reason",
        first_failure(
            [
                ("empty", F.col("value").isNull() | (F.octet_length(F.col("value")) == 0)),
                ("malformed", ~F.coalesce(is_json_object(text), F.lit(False))),
                ("no_user", F.coalesce(user_type, F.lit("")) != "STRING"),
            ]
        ),
    )
