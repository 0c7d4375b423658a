"""Object addresses of the form s3://<bucket>/<object_key>."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, a non-empty bucket without slashes, one slash, a non-empty key (which may hold
# slashes, spaces, '%' and line breaks).
S3_URI_PATTERN = r"(?s)^s3://([^/]+)/(.+)$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uri_is_wellformed(uri: Column | str) -> Column:
    return _c(uri).rlike(S3_URI_PATTERN)


def uri_bucket(uri: Column | str) -> Column:
    """The bucket of a well-formed URI, else null."""
    u = _c(uri)
    return F.when(u.rlike(S3_URI_PATTERN), F.regexp_extract(u, S3_URI_PATTERN, 1))


def uri_object_key(uri: Column | str) -> Column:
    """The object key of a well-formed URI, else null."""
    u = _c(uri)
    return F.when(u.rlike(S3_URI_PATTERN), F.regexp_extract(u, S3_URI_PATTERN, 2))


def make_uri(bucket: Column | str, object_key: Column | str) -> Column:
    return F.concat(F.lit("s3://"), _c(bucket), F.lit("/"), _c(object_key))


def split_uri_prefix(prefix: str) -> tuple[str, str]:
    """('bucket', 'key prefix') of a URI prefix such as s3://corpus-raw/texts/.

    The key prefix is a plain string prefix, not a directory: s3://b/te lists texts/...
    """
    if not prefix.startswith("s3://"):
        raise ValueError(f"not an s3:// prefix: {prefix!r}")
    rest = prefix[len("s3://"):]
    bucket, _, key_prefix = rest.partition("/")
    if not bucket:
        raise ValueError(f"no bucket in prefix: {prefix!r}")
    return bucket, key_prefix


def file_path_problem(bucket: Column | str, object_key: Column | str) -> Column:
    """Why ``<bucket>/<object_key>`` can't be the path of a file, or null if it can.

    File systems have no empty names, keep ``.`` and ``..`` for themselves, and allow no NUL
    and at most 255 bytes in a name.
    """
    names = F.concat(F.array(_c(bucket)), F.split(_c(object_key), "/"))
    return (
        F.when(_c(bucket).isNull() | _c(object_key).isNull(), F.lit("null address"))
        .when(_c(bucket).contains("/"), F.lit("slash in bucket"))
        .when(F.exists(names, lambda name: name == ""), F.lit("empty name"))
        .when(F.exists(names, lambda name: name.isin(".", "..")), F.lit("relative name"))
        .when(F.exists(names, lambda name: name.contains("\0")), F.lit("NUL in name"))
        .when(F.exists(names, lambda name: F.octet_length(name) > 255), F.lit("long name"))
    )
