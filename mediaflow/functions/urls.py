"""URL parts, identities and rewrites as column expressions.

Regexes are used instead of ``parse_url``: captured URLs hold spaces and raw JSON in their
queries, which make the standard parser return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme://authority path ?query #fragment
_PARTS = r"^(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(#.*)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def host_of(url: Column | str) -> Column:
    """Lower-cased host: the text after '://' up to the first '/', '?', '#' or ':'; else null."""
    u = _c(url)
    return F.when(u.contains("://"), F.lower(F.regexp_extract(u, r"://([^/?#:]*)", 1)))


def host_in(url: Column | str, domains: list[str]) -> Column:
    """The host equals one of the domains or is a subdomain of one. No domains keeps every row."""
    if not domains:
        return F.lit(True)
    host = host_of(url)
    conds = [(host == d.lower()) | host.endswith("." + d.lower()) for d in domains]
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return F.coalesce(out, F.lit(False))


def query_param(url: Column | str, name: str) -> Column:
    """The raw (still encoded) value of the first query parameter called ``name``, else null."""
    query = F.regexp_extract(_c(url), _PARTS, 4)
    pairs = F.split(query, "&")
    match = F.filter(pairs, lambda p: F.split_part(p, F.lit("="), F.lit(1)) == name)
    first = F.try_element_at(match, F.lit(1))
    return F.when(F.size(match) > 0, F.substring(first, len(name) + 2, 1 << 30))


def increment_param(url: Column | str, name: str = "page") -> Column:
    """The URL with integer parameter ``name`` increased by one, other parameters untouched.

    A URL without the parameter gains ``name=1`` at the end of its query. A non-integer value
    gives null. The path and fragment are kept as they are.
    """
    u = _c(url)
    base = F.concat(
        F.when(F.regexp_extract(u, _PARTS, 1) != "", F.concat(F.regexp_extract(u, _PARTS, 1), F.lit(":"))).otherwise(""),
        F.when(u.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"), F.concat(F.lit("//"), F.regexp_extract(u, _PARTS, 2))).otherwise(""),
        F.regexp_extract(u, _PARTS, 3),
    )
    query = F.regexp_extract(u, _PARTS, 4)
    fragment = F.regexp_extract(u, _PARTS, 5)
    pairs = F.split(query, "&")

    def is_target(p):
        return F.split_part(p, F.lit("="), F.lit(1)) == name

    def bump(p):
        value = F.substring(p, len(name) + 2, 1 << 30)
        return F.concat(F.lit(name + "="), (value.try_cast("bigint") + 1).cast("string"))

    bumped = F.transform(pairs, lambda p: F.when(is_target(p), bump(p)).otherwise(p))
    has_param = F.exists(pairs, is_target)
    all_ints = ~F.exists(bumped, lambda p: p.isNull())
    new_query = (
        F.when(query == "", F.lit(f"{name}=1"))
        .when(has_param, F.when(all_ints, F.array_join(bumped, "&")))
        .otherwise(F.concat(query, F.lit(f"&{name}=1")))
    )
    return F.when(u.isNotNull() & new_query.isNotNull(), F.concat(base, F.lit("?"), new_query, fragment))


def url_identity(url: Column | str) -> Column:
    """What makes two request URLs the same request.

    Scheme, lower-cased host and path, plus the query parameters decoded (``+`` and ``%20`` are
    both a space) and sorted by name, then value. The fragment is ignored.
    """
    u = _c(url)
    query = F.regexp_extract(u, _PARTS, 4)
    pairs = F.filter(F.split(query, "&"), lambda p: p != "")

    def decode(text):
        return F.coalesce(F.try_url_decode(text), text)

    params = F.transform(
        pairs,
        lambda p: F.struct(
            decode(F.split_part(p, F.lit("="), F.lit(1))).alias("name"),
            decode(F.regexp_extract(p, r"^[^=]*=?(.*)$", 1)).alias("value"),
        ),
    )
    return F.struct(
        F.regexp_extract(u, _PARTS, 1).alias("scheme"),
        F.lower(F.regexp_extract(u, _PARTS, 2)).alias("host"),
        F.regexp_extract(u, _PARTS, 3).alias("path"),
        F.array_sort(params).alias("params"),
    )


def url_key(url: Column | str) -> Column:
    """A compact join key for ``url_identity``: the SHA-256 of its JSON text. Shuffles and
    hash tables then carry 64 hex characters instead of the whole decoded URL."""
    return F.sha2(F.to_json(url_identity(url)), 256)
