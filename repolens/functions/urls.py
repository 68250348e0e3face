"""Owner of a repository, derived from its page URL.

Both rules read the URL the way a standard URL splitter does: tabs and line breaks are
removed, leading blanks and control characters are stripped, an optional scheme and an
optional ``//host`` part are skipped, and the path ends at the first ``?`` or ``#``.
A host with an unbalanced or malformed bracket is a parse error, which gives null.
Neither rule checks the host, folds case or percent-decodes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional scheme, optional //authority, then the path up to a query or fragment.
_URL_PARTS = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)"
# Schemes whose last path part can carry parameters after a ';', and those parameters.
_SCHEMES_WITH_PARAMETERS = [
    "", "http", "https", "shttp", "ftp", "sftp", "hdl", "prospero", "imap", "rtsp", "rtsps", "rtspu", "sip", "sips", "mms", "tel",
]
_PARAMETERS = ";[^/]*$"
# The host checked when the authority holds brackets: from its first "[" to the next "]".
_BRACKETED = r"\[([^\]]*)"
# IP literal grammar: IPvFuture, or IPv6 as eight groups, or with one "::" (at most seven
# groups), either form may end in a dotted IPv4 address; an optional non-empty zone follows.
_IPV_FUTURE = r"^v[0-9A-Fa-f]+\..+$"
_ZONE = r"^[^%]*(%[^%/]+)?$"
_V4 = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}"
_H = r"[0-9A-Fa-f]{1,4}"
_FULL = rf"^({_H}:){{7}}{_H}$|^({_H}:){{6}}{_V4}$"
_COMPRESSED = rf"^(({_H}:)*{_H})?::(({_H}:)*{_H})?$"
_COMPRESSED_V4 = rf"^(({_H}:)*{_H})?::(({_H}:)*)?{_V4}$"


def _is_ip_literal(host: Column) -> Column:
    """True when a bracketed host is an IPv6 (optionally zoned) or IPvFuture literal."""
    address = F.regexp_extract(host, r"^([^%]*)", 1)
    parts = F.size(F.filter(F.split(address, ":"), lambda part: part != ""))
    ipv6 = host.rlike(_ZONE) & (
        address.rlike(_FULL)
        | (address.rlike(_COMPRESSED) & (parts <= 7))
        | (address.rlike(_COMPRESSED_V4) & (parts <= 6))
    )
    return host.rlike(_IPV_FUTURE) | ipv6


def _cleaned(url: Column) -> Column:
    no_breaks = F.regexp_replace(url, r"[\t\r\n]", "")
    return F.regexp_replace(no_breaks, r"^[\x00-\x20]+", "")


def _broken_authority(authority: Column) -> Column:
    """True for an authority with an unmatched bracket or a bracketed host that is not an IP literal."""
    has_open, has_close = F.instr(authority, "[") > 0, F.instr(authority, "]") > 0
    host = F.regexp_extract(authority, _BRACKETED, 1)
    return (has_open != has_close) | (has_open & has_close & ~_is_ip_literal(host))


def url_path(url) -> Column:
    """Path of a URL, or null for a null URL or a broken bracketed host."""
    url = F.col(url) if isinstance(url, str) else url
    cleaned = _cleaned(url)
    authority = F.regexp_extract(cleaned, _URL_PARTS, 2)
    path = F.regexp_extract(cleaned, _URL_PARTS, 3)
    return F.when(url.isNull() | _broken_authority(authority), F.lit(None).cast("string")).otherwise(path)


def owner_from_url(url) -> Column:
    """Strict rule: the first path segment, only when non-empty and followed by '/'."""
    segment = F.regexp_extract(url_path(url), r"^/([^/]+)/", 1)
    return F.nullif(segment, F.lit(""))


def owner_from_url_lenient(url) -> Column:
    """Lenient rule: element 1 of the path split on '/', which may be ''; null if absent.

    Without a scheme, or with one that has parameters, the path ends before those of its last part.
    """
    url = F.col(url) if isinstance(url, str) else url
    scheme = F.lower(F.regexp_extract(_cleaned(url), _URL_PARTS, 1))
    path = url_path(url)
    path = F.when(scheme.isin(_SCHEMES_WITH_PARAMETERS), F.regexp_replace(path, _PARAMETERS, "")).otherwise(path)
    return F.get(F.split(path, "/"), 1)


# The same rules in DuckDB SQL, for reference queries.
_URL_PARTS_SQL = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)"


def _is_ip_literal_sql(host: str) -> str:
    address = f"regexp_extract({host}, '^([^%]*)', 1)"
    parts = f"len(list_filter(string_split({address}, ':'), lambda p: p <> ''))"
    return (
        f"(regexp_matches({host}, '{_IPV_FUTURE}') OR (regexp_matches({host}, '{_ZONE}') AND ("
        f"regexp_matches({address}, '{_FULL}') "
        f"OR (regexp_matches({address}, '{_COMPRESSED}') AND {parts} <= 7) "
        f"OR (regexp_matches({address}, '{_COMPRESSED_V4}') AND {parts} <= 6))))"
    )


def _cleaned_sql(col: str) -> str:
    return rf"regexp_replace(regexp_replace({col}, '[\t\r\n]', '', 'g'), '^[\x00-\x20]+', '')"


def url_path_sql(col: str) -> str:
    """DuckDB expression for the path of URL column ``col`` (null when broken)."""
    cleaned = _cleaned_sql(col)
    authority = f"regexp_extract({cleaned}, '{_URL_PARTS_SQL}', 2)"
    host = rf"regexp_extract({authority}, '\[([^\]]*)', 1)"
    has_open, has_close = f"(strpos({authority}, '[') > 0)", f"(strpos({authority}, ']') > 0)"
    broken = (
        f"({has_open} <> {has_close} OR ({has_open} AND {has_close} "
        f"AND NOT {_is_ip_literal_sql(host)}))"
    )
    return (
        f"(CASE WHEN {col} IS NULL OR {broken} "
        f"THEN NULL ELSE regexp_extract({cleaned}, '{_URL_PARTS_SQL}', 3) END)"
    )


def strict_owner_sql(col: str) -> str:
    """DuckDB expression for the strict owner of URL column ``col``."""
    return f"nullif(regexp_extract({url_path_sql(col)}, '^/([^/]+)/', 1), '')"


def lenient_owner_sql(col: str) -> str:
    """DuckDB expression for the lenient owner of URL column ``col``."""
    scheme = f"lower(regexp_extract({_cleaned_sql(col)}, '{_URL_PARTS_SQL}', 1))"
    path = url_path_sql(col)
    named = ", ".join(f"'{s}'" for s in _SCHEMES_WITH_PARAMETERS)
    return f"string_split(CASE WHEN {scheme} IN ({named}) THEN regexp_replace({path}, '{_PARAMETERS}', '') ELSE {path} END, '/')[2]"


URL_PATH_SQL = url_path_sql("htmlUrl")

OWNER_FROM_URL_SQL = f"SELECT id, htmlUrl, {strict_owner_sql('htmlUrl')} AS owner FROM repo_catalog"

OWNER_FROM_URL_LENIENT_SQL = f"SELECT id, htmlUrl, {lenient_owner_sql('htmlUrl')} AS owner FROM repo_catalog"

OWNER_RULE_DISAGREEMENTS_SQL = f"""
SELECT htmlUrl, strictOwner, lenientOwner FROM (
  SELECT htmlUrl,
         {strict_owner_sql('htmlUrl')} AS strictOwner,
         {lenient_owner_sql('htmlUrl')} AS lenientOwner
  FROM (SELECT DISTINCT htmlUrl FROM repo_catalog))
WHERE strictOwner IS DISTINCT FROM lenientOwner
"""
