"""Column expressions shared by every job."""

from linksign.functions.text import (
    NUMBER_TOKEN,
    binarize_sign,
    name_key,
    parse_post_time,
    parse_properties,
    parse_sign,
    property_reason,
    sign_is_valid,
    strip_ws,
    token_count,
)

__all__ = [
    "NUMBER_TOKEN",
    "binarize_sign",
    "name_key",
    "parse_post_time",
    "parse_properties",
    "parse_sign",
    "property_reason",
    "sign_is_valid",
    "strip_ws",
    "token_count",
]
