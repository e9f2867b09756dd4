"""Code labels of the vendor, rate-code and payment-type dimensions.

Two label sets exist.  The full and stepwise warehouses label every code and
use a catch-all for codes they do not know.  The incremental warehouse fills
labels only where they are missing and leaves unknown vendors unlabelled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the full and stepwise warehouses: code -> label, then the label of any other code.
FULL_VENDOR_LABELS = {1: "Creative Mobile Technologies", 2: "Verifone"}
FULL_VENDOR_DEFAULT = "Other / Unknown"

FULL_RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
FULL_RATE_CODE_DEFAULT = "Other / Unknown"

PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_TYPE_DEFAULT = "Other"

# Labels of the incremental warehouse; an unknown vendor gets no label (None).
INCREMENTAL_VENDOR_LABELS = {1: "Creative Mobile Technologies (CMT)", 2: "VeriFone (VTS)"}
INCREMENTAL_VENDOR_DEFAULT = None

INCREMENTAL_RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
INCREMENTAL_RATE_CODE_DEFAULT = "Unknown"

# (labels, default) per code dimension and label set.
FULL_LABEL_SETS = {
    "vendor": (FULL_VENDOR_LABELS, FULL_VENDOR_DEFAULT),
    "rate_code": (FULL_RATE_CODE_LABELS, FULL_RATE_CODE_DEFAULT),
    "payment_type": (PAYMENT_TYPE_LABELS, PAYMENT_TYPE_DEFAULT),
}

INCREMENTAL_LABEL_SETS = {
    "vendor": (INCREMENTAL_VENDOR_LABELS, INCREMENTAL_VENDOR_DEFAULT),
    "rate_code": (INCREMENTAL_RATE_CODE_LABELS, INCREMENTAL_RATE_CODE_DEFAULT),
    "payment_type": (PAYMENT_TYPE_LABELS, PAYMENT_TYPE_DEFAULT),
}


def decode_labels(code: Column, labels: dict[int, str], default: str | None) -> Column:
    """A simple CASE from code to label; NULL codes give NULL."""
    expr = None
    for value, label in labels.items():
        expr = F.when(code == value, F.lit(label)) if expr is None else expr.when(code == value, F.lit(label))
    fallback = F.lit(default).cast("string")
    expr = fallback if expr is None else expr.otherwise(fallback)
    return F.when(code.isNotNull(), expr)
