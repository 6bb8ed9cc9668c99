"""Builders of small made-up session exports for tests."""

from __future__ import annotations

from voltcast.schema import SESSION_COLUMNS

# Header spelling of the export (mixed case), in column order.
EXPORT_HEADERS = [
    "session_ID", "User_ID", "Garage_ID", "User_type", "Shared_ID", "Start_plugin", "Start_plugin_hour",
    "End_plugout", "End_plugout_hour", "El_kWh", "Duration_hours", "month_plugin", "weekdays_plugin",
    "Plugin_category", "Duration_category", "Remarks",
]


def export_rows(spark, rows: list[dict]):
    """A raw export DataFrame; each dict gives fields by normalised name, the rest are null."""
    data = []
    for i, r in enumerate(rows):
        row = []
        for name in SESSION_COLUMNS:
            value = r.get(name)
            if name == "session_id":
                row.append(int(value if value is not None else i + 1))
            else:
                row.append(None if value is None else str(value))
        data.append(tuple(row))
    schema = ", ".join(
        f"`{h}` {'bigint' if h == 'session_ID' else 'string'}" for h in EXPORT_HEADERS
    )
    return spark.createDataFrame(data, schema)


def session(start: str, kwh=None, end=None, hours=None, **extra) -> dict:
    return {"start_plugin": start, "el_kwh": kwh, "end_plugout": end, "duration_hours": hours, **extra}
