"""Table definitions for a data folder: CSV paths and schemas."""

from __future__ import annotations

from dataclasses import dataclass

# Forecast files use an uppercase ID header; internal tables use lowercase.
ID_HEADER = "ID"


@dataclass(frozen=True)
class TableSpec:
    """A table's CSV paths relative to the data folder, DDL schema, and required columns."""

    csv_paths: tuple[str, ...]
    schema: str
    required: tuple[str, ...]

    @property
    def column_types(self) -> dict[str, str]:
        """Mapping of column name to SQL type, in schema order."""
        return dict(column.split() for column in self.schema.split(","))


TABLES = {
    "receivals": TableSpec(
        ("kernel/receivals.csv",),
        "row_no bigint, rm_id bigint, date_arrival string, net_weight double, ticket_no bigint, "
        "purchase_order_id bigint, item_no int, supplier_id bigint, receival_status string, note string",
        ("rm_id", "date_arrival", "net_weight"),
    ),
    "purchase_orders": TableSpec(
        ("kernel/purchase_orders.csv",),
        "row_no bigint, purchase_order_id bigint, item_no int, rm_id bigint, supplier_id bigint, quantity double, "
        "delivery_date date, status string, created_at timestamp_ntz, modified_at timestamp_ntz",
        (
            "purchase_order_id",
            "item_no",
            "rm_id",
            "quantity",
            "delivery_date",
            "status",
            "modified_at",
        ),
    ),
    "materials": TableSpec(
        ("extended/materials.csv",),
        "row_no bigint, rm_id bigint, alloy string, format_type string, stock_location string, description string",
        ("rm_id", "alloy", "format_type"),
    ),
    # Some exports misspell the name of this file.
    "transportation": TableSpec(
        ("extended/transportation.csv", "extended/transportaton.csv"),
        "ticket_no bigint, transporter_name string, vehicle_no string, weighed_at timestamp_ntz, "
        "gross_weight double, tare_weight double, packaging_weight double",
        ("ticket_no", "weighed_at", "gross_weight", "tare_weight"),
    ),
    "prediction_mapping": TableSpec(
        ("prediction_mapping.csv",),
        "id bigint, rm_id bigint, forecast_start_date date, forecast_end_date date",
        ("id", "rm_id", "forecast_start_date", "forecast_end_date"),
    ),
    "sample_submission": TableSpec(
        ("sample_submission.csv",),
        "id bigint, predicted_weight double",
        ("id", "predicted_weight"),
    ),
    "solution": TableSpec(
        ("solution.csv",), "id bigint, weight double", ("id", "weight")
    ),
    "submissions": TableSpec(
        ("submissions.csv",),
        "submission_name string, id bigint, predicted_weight double",
        ("submission_name", "id", "predicted_weight"),
    ),
    "submission_notes": TableSpec(
        ("submission_notes.csv",),
        "submission_name string, submitted_at timestamp_ntz, model_family string, notes string",
        ("submission_name",),
    ),
}

# Input tables for forecasting. Jobs still run if the optional tables are missing.
REQUIRED_DATASET_TABLES = (
    "receivals",
    "purchase_orders",
    "prediction_mapping",
    "sample_submission",
)
OPTIONAL_DATASET_TABLES = ("materials", "transportation")
