"""Schemas (column names and types) for all input tables."""

EVENT_FIELDS = (
    "msisdn",
    "latitude",
    "longitude",
    "domain",
    "new_category",
    "province_name",
    "province_id",
)

TABLES = {
    "dpi_events": {
        "event_id": "bigint",
        **dict.fromkeys(EVENT_FIELDS, "string"),
        "event_time": "timestamp",
        "received_at": "timestamp",
    },
    "dpi_messages": {
        "message_id": "bigint",
        "received_at": "timestamp",
        "payload": "string",
    },
    "dpi_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "crm_data": {
        "msisdn": "string",
        "age": "int",
        "gender": "string",
        "address": "string",
    },
    "crm_rows": {
        "row_seq": "bigint",
        "msisdn": "string",
        "age": "string",
        "gender": "string",
        "address": "string",
    },
    "crm_updates": {
        "update_id": "bigint",
        "batch_no": "int",
        "msisdn": "string",
        "age": "int",
        "gender": "string",
        "address": "string",
        "updated_at": "timestamp",
    },
    "domain_data": {"domain": "string", "category": "string"},
    "domain_rows": {
        "row_seq": "bigint",
        "batch_no": "int",
        "domain": "string",
        "category": "string",
        "listed_at": "timestamp",
    },
    "ads_config": {
        "store_id": "bigint",
        "store_name": "string",
        "address": "string",
        "latitude": "double",
        "longitude": "double",
        "target_domains": "string",
        "target_category": "string",
        "target_radius": "double",
        "min_age": "int",
        "max_age": "int",
    },
    "store_target_domains": {"id": "bigint", "store_id": "bigint", "domain": "string"},
    "log_voucher": {
        "id": "bigint",
        "msisdn": "string",
        "province_name": "string",
        "province_id": "string",
        "new_category": "string",
        "domain": "string",
        "store_id": "bigint",
        "store_name": "string",
        "gender": "string",
        "age": "int",
        "type_ad": "int",
        "created_at": "timestamp",
    },
    "voucher_trials": {
        "trial_id": "bigint",
        "decided_at": "timestamp",
        "msisdn": "string",
        "store_id": "bigint",
        "type_ad": "int",
        "held_out": "boolean",
    },
    "location_pings": {
        "ping_id": "bigint",
        "msisdn": "string",
        "latitude": "double",
        "longitude": "double",
        "seen_at": "timestamp",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
