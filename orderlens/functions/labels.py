"""Display labels for category names and payment codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment codes and their display names; other codes are shown as they are.
PAYMENT_LABELS = {
    "credit_card": "Credit card",
    "boleto": "Boleto",
    "voucher": "Voucher",
    "debit_card": "Debit card",
}


def category_label(col: Column) -> Column:
    """'_' to space, ' and ' to ' & ', then each space-separated word capitalised."""
    spaced = F.replace(F.replace(col, F.lit("_"), F.lit(" ")), F.lit(" and "), F.lit(" & "))
    return F.initcap(spaced)


def payment_label(col: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in PAYMENT_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col), col)
