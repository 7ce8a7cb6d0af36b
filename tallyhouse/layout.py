"""The shape of a purchase-order export and the periods the warehouse covers."""

import re
from datetime import date

# Required header for every export, in column order.
EXPORT_HEADER = (
    "Creation Date",
    "Purchase Date",
    "Fiscal Year",
    "LPA Number",
    "Purchase Order Number",
    "Requisition Number",
    "Acquisition Type",
    "Sub-Acquisition Type",
    "Acquisition Method",
    "Sub-Acquisition Method",
    "Department Name",
    "Supplier Code",
    "Supplier Name",
    "Supplier Qualifications",
    "Supplier Zip Code",
    "CalCard",
    "Item Name",
    "Item Description",
    "Quantity",
    "Unit Price",
    "Total Price",
    "Classification Codes",
    "Normalized UNSPSC",
    "Commodity Title",
    "Class",
    "Class Title",
    "Family",
    "Family Title",
    "Segment",
    "Segment Title",
    "Location",
    "REMOVE AMERISOURCE",
)

TEXT_COLUMNS = tuple(
    re.sub(r"\W", "_", column_name.lower()) for column_name in EXPORT_HEADER
)

# Source system artifact: retained in the raw layer and counted by the quality report, but never staged.
DROPPED_COLUMN = "remove_amerisource"

# Order numbers are not unique across departments, so orders need a composite key.
ORDER_KEY = ("department_name", "purchase_order_number")

FISCAL_START_MONTH = 7

# Range covered by the date dimension.
CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2016, 6, 30)

# Expected range of order line creation dates, aligned to fiscal years.
REPORTING_START = date(2012, 7, 1)
REPORTING_END = date(2015, 6, 30)

# Default fiscal year for a re-export.
LATEST_FISCAL_YEAR = "2014-2015"
