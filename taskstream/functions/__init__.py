"""Column functions over payloads: UTF-8 text, strict JSON decoding and encoding."""

from taskstream.functions.encode import encode_json
from taskstream.functions.payload import (
    decode_json,
    json_field_types,
    object_keys,
    payload_text,
    utc_day,
)

__all__ = ["decode_json", "encode_json", "json_field_types", "object_keys", "payload_text", "utc_day"]
