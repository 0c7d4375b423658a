"""Column expressions: tokenizing, decoding, URIs and report lines."""

from termflow.functions.text import TERM_PATTERN, decode_utf8, extract_terms, length_line, utf8_bytes
from termflow.functions.uris import S3_URI_PATTERN, make_uri, uri_bucket, uri_is_wellformed, uri_object_key

__all__ = [
    "TERM_PATTERN",
    "S3_URI_PATTERN",
    "decode_utf8",
    "extract_terms",
    "length_line",
    "make_uri",
    "uri_bucket",
    "uri_is_wellformed",
    "uri_object_key",
    "utf8_bytes",
]
